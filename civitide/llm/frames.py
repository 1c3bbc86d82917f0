"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitide.scratch import temporary_tables

PersistFn = Callable[[DataFrame], DataFrame]

# Sentinel for null ids, so they sort last.
MAX_ID = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(quoted_col(name), F.lit(""))


def valid_utf8_text(name: str) -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 bytes replaced so Python can decode it."""
    return F.make_valid_utf8(text_or_empty(name))


def non_null_id(name: str) -> Column:
    """Cast an id column to bigint, replacing nulls with :data:`MAX_ID`."""
    return F.coalesce(quoted_col(name).cast("bigint"), F.lit(MAX_ID))


def fingerprint(name: str) -> Column:
    """Return the first 16 bytes of a text column's SHA-256 hash."""
    return F.unhex(F.substring(F.sha2(text_or_empty(name), 256), 1, 32))


def wrap(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    return rows.select(
        F.struct("*").alias("row"), *[columns[name].alias(name) for name in columns]
    )


def unwrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct created by :func:`wrap`, adding or overwriting ``columns``."""
    original_cols = {
        name.lower() if name.lower() in columns else name: F.col("row")[name]
        for name in rows.schema["row"].dataType.names
    }
    # Rename last, or an expression's input could resolve to a caller's column of the same name.
    output_cols = original_cols | columns
    positional_cols = [
        column.alias(f"#{index}") for index, column in enumerate(output_cols.values())
    ]
    return rows.select(*positional_cols).toDF(*output_cols)


def exclude_ids(rows: DataFrame, excluded_df: DataFrame, id_column: str) -> DataFrame:
    """Drop rows whose id is in ``excluded_df``, using a null-safe anti join."""
    ids = excluded_df.select(non_null_id(id_column).alias("id"))
    return unwrap_rows(
        wrap(rows, id=non_null_id(id_column)).join(ids, "id", "left_anti")
    )


def bottom_k_sample(rows: DataFrame, k: int) -> DataFrame:
    """Sample up to ``k`` rows with the lowest values of the hash column ``draw``.

    Hashes are uniformly distributed, so a map-side filter can drop all but about ``2 * k`` rows.
    Without it, every partition would send its own ``k`` rows to a single task.
    """
    row_count, min_hash = rows.agg(
        F.count("*"), F.coalesce(F.min("draw"), F.lit(0))
    ).first()
    cutoff = min(min_hash + 2 * k * 2**64 // max(row_count, 1), MAX_ID)
    return rows.filter(F.col("draw") <= cutoff).orderBy("draw").limit(k)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def steps(spark: SparkSession) -> Iterator[PersistFn]:
    """Yield a function that checkpoints a step's result to shared storage until the context exits.

    Losing an executor then recomputes at most one step. Later steps read the checkpoint, so eager
    shuffle file cleanup is enabled, which limits a job's disk usage to that of its largest step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with temporary_tables() as persist:
            yield persist
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
