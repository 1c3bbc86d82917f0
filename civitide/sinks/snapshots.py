"""Snapshot storage for a set of tables that is replaced atomically."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from civitide.scratch import save_table
from civitide.session import run_concurrently
from civitide.sinks.commits import CommitLog


class SnapshotStore:
    """Named tables that are committed atomically, so readers never see a partial write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.commits = CommitLog(spark, root)

    @contextmanager
    def replace(self, label: str = "all") -> Iterator[str]:
        """Yield a directory for the next snapshot and commit it when the block completes."""
        with self.commits.write(label) as snapshot_dir:
            yield snapshot_dir
        self.commits.retire(self.commits.all()[:-1])

    def write(
        self,
        tables: Mapping[str, DataFrame],
        label: str = "all",
        then: Callable[[], Mapping[str, DataFrame]] = dict,
    ) -> dict[str, DataFrame]:
        """Write a new snapshot of all tables and return DataFrames backed by the written files.

        ``then`` is called after ``tables`` are written and returns more tables for the snapshot.
        """
        with self.replace(label) as snapshot_dir:
            writes = [
                partial(save_table, tables[name], f"{snapshot_dir}/{name}")
                for name in tables
            ]
            saved_tables = dict(zip(tables, run_concurrently(self.spark, writes)))
            for name, df in then().items():
                saved_tables[name] = save_table(df, f"{snapshot_dir}/{name}")
            return saved_tables

    def path(self, name: str) -> str:
        """Return the path of a table in the latest snapshot."""
        return f"{self.commits.latest_path()}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.spark.read.parquet(self.path(name))
