"""Ingest all feeds into typed tables and publish them for SQL users."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from civitide.defaults import AS_OF, NUM_BATCHES, TIMEZONE
from civitide.operators.social.feed import POSTS
from civitide.operators.transit.feed import PREDICTIONS
from civitide.plans import inputs
from civitide.session import run_concurrently
from civitide.sinks import warehouse
from civitide.sinks.snapshots import SnapshotStore
from civitide.sources.replay import stream_table
from civitide.sources.tables import read_table
from civitide.streaming import ingest, runner


def message_quarantine(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return one row per field-level schema violation in the prediction and post feeds.

    Rejected messages are stored in full with their errors. Valid ones are stored in typed tables.
    """
    feeds = {inputs.RAW_TABLE_BY_FEED[feed]: feed for feed in (PREDICTIONS, POSTS)}
    tables = {}
    for name, feed in feeds.items():
        tables[name], tables[f"{name}_rejected"] = feed.conform(
            read_table(spark, data_dir, name)
        )
    stored_tables = SnapshotStore(spark, inputs.resolve_store_path(spark, store)).write(
        tables
    )
    violation_dfs = [
        stored_tables[f"{name}_rejected"].selectExpr(
            f"'{name}' AS feed", "seq_no", "inline(problems)"
        )
        for name in feeds
    ]
    return reduce(DataFrame.unionByName, violation_dfs)


def stream_message_ingest(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Append the four topic streams to their typed tables and return the message counts."""
    store = inputs.resolve_store_path(spark, store)
    table_names = sorted({table for table, _ in ingest.TOPICS.values()})
    readers = [
        partial(stream_table, spark, data_dir, name, store, batches)
        for name in table_names
    ]
    streams = dict(zip(table_names, run_concurrently(spark, readers)))
    runner.await_queries(ingest.start_ingest(streams, f"{store}/topics"))
    return ingest.count_ingested_messages(spark, f"{store}/topics")


def warehouse_publish(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    as_of: datetime | None = AS_OF,
    zone: str = TIMEZONE,
    namespace: str = warehouse.NAMESPACES[0],
) -> DataFrame:
    """Load the raw layer and publish its eleven tables and seven reports under ``namespace``.

    If ``as_of`` is None, the board views are evaluated as of query time.
    """
    tables = inputs.read_warehouse_schedule(spark, data_dir) | {
        name: inputs.current(spark, data_dir, feed)
        for feed, name in warehouse.FEED_TABLE_NAMES.items()
    }
    root = inputs.resolve_store_path(spark, store)
    return warehouse.publish(spark, tables, root, as_of, zone, namespace)
