"""Append each topic's valid messages to its typed table and quarantine the rejected ones."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civitide.functions.times import local_date
from civitide.operators.sensors.heart_rate import conform_heartbeats
from civitide.operators.sensors.weather import conform_weather
from civitide.operators.social.feed import conform_posts
from civitide.operators.transit.feed import conform_predictions
from civitide.schemas import DELIVERY
from civitide.streaming.runner import create_checkpointed_writer, await_queries

# Maps each topic to its raw source table and the function that conforms its messages.
TOPICS = {
    "arrivals": ("arrival_messages", conform_predictions),
    "posts": ("posts", conform_posts),
    "weather": ("sensor_messages", conform_weather),
    "heart_rate": ("sensor_messages", conform_heartbeats),
}
QUARANTINE = "quarantine"

# Topics with JSON payloads.
_PARSED_TOPICS = ("weather", "heart_rate")


def start_ingest(
    streams: Mapping[str, DataFrame], root: str, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Stream the raw tables into one table per topic and a quarantine table under ``root``.

    Nothing is deduplicated, so there is no state and no shuffle. Spark's file sink logs the files
    of each committed batch, so a restart neither loses nor duplicates rows.

    JSON payloads are parsed once into ``decoded/<topic>``, which feeds both the topic's table and
    the quarantine. Without ``trigger_interval``, this call blocks until that stage finishes before
    starting the downstream queries.
    """
    outputs = {}
    rejected_dfs = []
    staging_queries = []

    def start_append(name: str, df: DataFrame) -> StreamingQuery:
        writer = create_checkpointed_writer(
            df, f"{root}/checkpoints/{name}", trigger_interval
        )
        return writer.start(f"{root}/{name}", "parquet")

    def stage(name: str, df: DataFrame) -> DataFrame:
        staging_queries.append(start_append(name, df))
        return df.sparkSession.readStream.schema(df.schema).parquet(f"{root}/{name}")

    for topic, (table, conform) in TOPICS.items():
        options = (
            {"hold": partial(stage, f"decoded/{topic}")}
            if topic in _PARSED_TOPICS
            else {}
        )
        outputs[topic], rejected = conform(streams[table], **options)
        message = F.to_json(
            F.struct(*rejected.drop(*DELIVERY.names, "problems").columns)
        )
        rejected_dfs.append(
            rejected.select(
                F.lit(topic).alias("topic"),
                *DELIVERY.names,
                "problems",
                message.alias("message"),
            )
        )
    outputs[QUARANTINE] = reduce(DataFrame.unionByName, rejected_dfs)
    if not trigger_interval:
        await_queries(staging_queries)
    return [*staging_queries, *[start_append(name, df) for name, df in outputs.items()]]


def count_ingested_messages(spark: SparkSession, root: str) -> DataFrame:
    """Count messages, rows written and quarantined messages per topic and UTC date received."""
    schema = f"topic STRING, {DELIVERY.toDDL()}"

    def read_output(name: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{root}/{name}")

    outputs = [read_output(QUARANTINE).withColumn("is_row", F.lit(False))] + [
        read_output(topic).withColumns({"topic": F.lit(topic), "is_row": F.lit(True)})
        for topic in TOPICS
    ]
    return (
        reduce(DataFrame.unionByName, outputs)
        .groupBy(
            "topic", local_date("received_at", "UTC").alias("received_date"), "seq_no"
        )
        .agg(F.count_if("is_row").alias("yielded"))
        .groupBy("topic", "received_date")
        .agg(
            F.count("*").alias("messages"),
            F.sum("yielded").alias("rows_written"),
            F.count_if(F.col("yielded") == 0).alias("quarantined"),
        )
    )
