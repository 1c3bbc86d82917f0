"""Replay a stored feed in batches or as a stream."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitide import files
from civitide.defaults import NUM_BATCHES
from civitide.schemas import TIMESTAMP
from civitide.sources.tables import read_table, table_path

# Minimum compressed input size that justifies a separate task.
_TASK_BYTES = 2**20


def split_into_batches(
    df: DataFrame, column: str, batches: int = NUM_BATCHES
) -> list[DataFrame]:
    """Split ``df`` by ``column`` into at most ``batches`` contiguous ranges of similar size.

    ``column`` must be a non-null timestamp or integer column. Each range is a predicate that
    Spark pushes down to the scan.
    """
    if batches < 2:
        return [df]
    is_timestamp = df.schema[column].dataType == TIMESTAMP
    fractions = [index / batches for index in range(1, batches)]
    numeric_value = F.unix_micros(column) if is_timestamp else F.col(column)
    (quantiles,) = df.select(F.percentile_approx(numeric_value, fractions, 100)).first()
    split_points = [F.lit(quantile) for quantile in sorted(set(quantiles or []))]
    bounds = [
        None,
        *(map(F.timestamp_micros, split_points) if is_timestamp else split_points),
        None,
    ]
    batch_dfs = []
    for lower, upper in pairwise(bounds):
        batch_df = df if lower is None else df.filter(F.col(column) > lower)
        batch_dfs.append(
            batch_df if upper is None else batch_df.filter(F.col(column) <= upper)
        )
    return batch_dfs


def deliver(messages: DataFrame, output_dir: str, num_files: int) -> None:
    """Append new messages to ``output_dir`` as ``num_files`` files, split by received time."""
    spark = messages.sparkSession
    if files.exists(spark, output_dir):
        existing_df = spark.read.schema(messages.schema).parquet(output_dir)
        messages = messages.join(existing_df, "seq_no", "left_anti")
        if messages.isEmpty():
            return
    messages.repartitionByRange(num_files, "received_at", "seq_no").write.parquet(
        output_dir, "append"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    store: str,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Stream a raw feed table with its declared schema, in roughly ``batches`` micro-batches.

    A directory is streamed in place, and a later run with the same checkpoint picks up any new
    files. Spark can only stream directories, so a single file's messages are first staged in a
    directory under ``store``; later runs stage only the messages added to the file since.
    """
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    if files.is_file(spark, path):
        tasks_per_batch = math.ceil(
            files.size_in_bytes(spark, path) / batches / _TASK_BYTES
        )
        path = f"{store}/inbox/{name}"
        deliver(
            df,
            path,
            batches * min(tasks_per_batch, spark.sparkContext.defaultParallelism),
        )
    input_files = spark.read.schema(df.schema).parquet(path).inputFiles()
    files_per_batch = max(math.ceil(len(input_files) / batches), 1)
    return spark.readStream.load(
        path, "parquet", df.schema, maxFilesPerTrigger=files_per_batch
    )
