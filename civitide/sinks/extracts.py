"""The archive of schedule extracts."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitide import files
from civitide.functions.times import from_epoch_micros, to_utc, to_epoch_micros
from civitide.schemas import (
    CALENDAR_TABLES,
    INT,
    SCHEDULE_TABLES,
    TEXT,
    TIMESTAMP,
    record,
)
from civitide.session import run_concurrently
from civitide.sinks.commits import CommitLog

_UNDATED = "undated"

# The eight schedule tables, plus each extract's file manifest and quarantined lines.
_STORED_SCHEMAS = {
    **SCHEDULE_TABLES,
    **{name: record(schema, line_no=INT) for name, schema in CALENDAR_TABLES.items()},
    "files": record(file_name=TEXT, extract_time=TIMESTAMP),
    "unreadable_lines": record(file_name=TEXT, line=TEXT, extract_time=TIMESTAMP),
}


class ExtractStore:
    """Stores all extracts of the schedule tables as Parquet, partitioned by extract.

    An extract is the set of a table's rows that share an ``extract_time``; nulls form a separate
    extract. Each is read from the latest commit that contains it, so a redelivery replaces only
    its own extracts, and reading one extract scans only that partition.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = f"{str(root).rstrip('/')}/extracts"
        self._tables = {
            name: CommitLog(spark, f"{self._root}/{name}") for name in _STORED_SCHEMAS
        }

    def exists(self) -> bool:
        """Return whether anything has been written to the archive."""
        return files.exists(self.spark, self._root)

    def deliver(
        self, tables: Mapping[str, DataFrame], of: datetime | None = None
    ) -> None:
        """Write any number of complete extracts per table, in one pass and without a shuffle.

        If all tables share the extract time ``of``, even an empty table replaces its stored copy.
        """
        run_concurrently(
            self.spark, [partial(self._write, *entry, of) for entry in tables.items()]
        )

    def extract_times(self, table: str) -> list[datetime]:
        """Return a table's non-null extract times, oldest first."""
        return sorted(time for time in self._folders(table) if time is not None)

    def read(self, table: str) -> DataFrame:
        """Read all extracts of a table, including duplicate rows."""
        return self._read(table, list(self._folders(table).values()))

    def read_extract(self, table: str, extract_time: datetime | None) -> DataFrame:
        """Read one extract (None selects undated rows). The result is empty if it doesn't exist."""
        path = self._folders(table).get(extract_time and to_utc(extract_time))
        return self._read(table, [path] if path else [])

    def read_newest(self, table: str) -> DataFrame:
        """Read the distinct rows of a table's latest dated extract."""
        partition_paths = self._folders(table)
        latest_paths = [
            partition_paths[time] for time in self.extract_times(table)[-1:]
        ]
        return self._read(table, latest_paths).distinct()

    def calendar_lines(self, newest: bool = False) -> DataFrame:
        """Read valid agency and calendar lines; if ``newest``, only each file's latest extract."""
        table_dfs = [
            self.read(table).selectExpr(
                "*", f"'{table}.txt' AS file_name", "true AS is_valid"
            )
            for table in CALENDAR_TABLES
        ]
        lines_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), table_dfs
        )
        if not newest:
            return lines_df
        latest_df = self.read("files").groupBy("file_name").agg(F.max("extract_time"))
        join_keys = ["file_name", "extract_time"]
        return lines_df.join(latest_df.toDF(*join_keys), join_keys, "left_semi")

    def inventory(self) -> DataFrame:
        """Return the archived row count for each table and extract."""
        extract_time_dfs = [
            self.read(table).select(F.lit(table).alias("table_name"), "extract_time")
            for table in SCHEDULE_TABLES
        ]
        return (
            reduce(DataFrame.unionByName, extract_time_dfs)
            .groupBy("table_name", "extract_time")
            .agg(F.count("*").alias("row_count"))
        )

    def _write(self, table: str, df: DataFrame, of: datetime | None) -> None:
        partition_col = F.coalesce(
            F.unix_micros("extract_time").cast("string"), F.lit(_UNDATED)
        )
        with self._tables[table].write() as path:
            df.withColumn("extract", partition_col).write.partitionBy(
                "extract"
            ).parquet(path)
            if of:
                files.touch(
                    self.spark, f"{path}/extract={to_epoch_micros(of)}/_DELIVERED"
                )

    def _folders(self, table: str) -> dict[datetime | None, str]:
        commits = self._tables[table]
        committed_paths = {commit.path for commit in commits.all()}
        partition_paths = {}
        # Directory names start with the commit number, so later commits override earlier ones.
        for commit_dir, name in sorted(
            files.glob_subdirectories(self.spark, commits.root, "extract=*")
        ):
            if f"{commits.root}/{commit_dir}" in committed_paths:
                partition_value = name.removeprefix("extract=")
                time = (
                    None
                    if partition_value == _UNDATED
                    else from_epoch_micros(int(partition_value))
                )
                partition_paths[time] = f"{commits.root}/{commit_dir}/{name}"
        return partition_paths

    def _read(self, table: str, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(_STORED_SCHEMAS[table]).parquet(*paths)
