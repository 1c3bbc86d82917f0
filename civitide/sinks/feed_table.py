"""A feed's keyed table and its quarantine table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from civitide.functions.times import DAY, time_bucket_index
from civitide.operators.conform import ConformResult, Feed
from civitide.scratch import temporary_tables
from civitide.session import run_concurrently
from civitide.sinks.keyed_table import KeyedTable


class FeedTable:
    """Stores the latest valid message per key and quarantines invalid ones with their errors.

    Writes are idempotent and independent of batch boundaries and order, so the same object serves
    batch and streaming loads. ``dated_by`` names the timestamp column whose UTC day partitions the
    table. It must be part of the key or the first version column.
    """

    def __init__(
        self, spark: SparkSession, root: str, feed: Feed, dated_by: str | None = None
    ):
        self.spark = spark
        self.feed = feed
        self.name = feed.name
        path = f"{root}/{feed.name}"
        self.table = KeyedTable(
            spark, path, feed.keys, feed.version, by_day=bool(dated_by)
        )
        self.quarantine = KeyedTable(spark, f"{path}_quarantine", feed.rejected_keys)
        self._day = {"day": time_bucket_index(dated_by, DAY)} if dated_by else {}

    def apply(self, messages_df: DataFrame) -> DataFrame:
        """Validate a batch, upsert its valid and rejected rows, and return the valid rows."""
        return self.store(messages_df).valid

    def store(self, messages_df: DataFrame) -> ConformResult:
        """Like :meth:`apply`, but return valid and rejected rows, materialized for cheap reuse."""
        with temporary_tables() as materialize:
            options = {"hold": materialize} if self.feed.parses else {}
            valid_df, rejected_df = self.feed.conform(messages_df, **options)
            writes = [
                partial(self.table.upsert, valid_df.withColumns(self._day)),
                partial(self.quarantine.upsert, rejected_df),
            ]
            return ConformResult(*run_concurrently(self.spark, writes))

    def read(self) -> DataFrame:
        """Read the table without its internal deduplication and partition columns."""
        return self.table.read().drop(*self.feed.hidden, "day")
