"""Upserts into a Parquet table with one row per key."""

import json
from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civitide import files
from civitide.operators.joins import lookup, bloom_prefilter, sieve_sql
from civitide.operators.ranking import latest_per_key
from civitide.sinks.commits import RETENTION_SECONDS, COMMIT_MARKER, Commit, CommitLog
from civitide.sinks.report_views import quoted

# A transform that returns a subset of its input rows, with the same schema.
Filter = Callable[[DataFrame], DataFrame]

# Label for single-batch commits. A compaction is labelled with the first commit number it replaces.
_BATCH = "batch"

_SCHEMA = "_SCHEMA"


class KeyedTable:
    """A merge-on-read table that keeps the entire row with the highest ``version`` for each key.

    On ties, or without version columns, the last write wins. Applying a batch twice in a row is
    therefore idempotent, and with unique versions the result is independent of batch order.

    To avoid a full table rewrite, each batch is written to its own directory without a shuffle,
    and readers deduplicate by key. Once there are ``loose_folders`` active directories, newer ones
    are compacted with any older one that is no larger than their combined size. The directory count
    and write amplification stay logarithmic in the table's size.

    With ``by_day``, files are partitioned by ``day`` (days since the epoch), and reads that filter
    on it prune the other partitions. Any day filter is safe if ``day`` is part of the key. A lower
    bound is also safe if ``day`` never decreases from one version to the next.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        version: Sequence[str] = (),
        by_day: bool = False,
        loose_folders: int = 8,
        keep_seconds: float = RETENTION_SECONDS,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.version = list(version)
        self._partitions = ["day"] if by_day else []
        self.loose_folders = loose_folders
        self._commits = CommitLog(spark, path, keep_seconds)
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether any batch, even an empty one, has been committed."""
        return self._commits.latest() is not None

    def upsert(self, df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Upsert a batch atomically and return it, read back from storage for cheap reuse.

        Existing rows in ``replacing`` are deleted unless ``df`` contains the same key.
        """
        if len(self._live()) >= self.loose_folders:
            self.tidy()
        changes_df = df.selectExpr("*", "true AS _present")
        if replacing is not None:
            tombstone_cols = dict.fromkeys(
                [*self.keys, *self.version, *self._partitions]
            )
            tombstones_df = replacing.selectExpr(*tombstone_cols, "false AS _present")
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        with self._commits.write(_BATCH) as path:
            self._write(changes_df, path)
        self._schema = changes_df.schema
        return _present(self._folder(path))

    def tidy(self) -> None:
        """Compact commits, starting at the oldest that is no larger than all newer ones combined."""
        commits = self._live()
        sizes = self._sizes(commits)
        eligible_indices = [
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        ]
        if eligible_indices:
            self._merge(commits[eligible_indices[0] :], whole=eligible_indices[0] == 0)

    def compact(self) -> str:
        """Compact the table into one directory with one row per key, for plain Parquet readers."""
        self._merge(self._live(), whole=True)
        return self._commits.latest_path()

    def read(self) -> DataFrame:
        """Read the current snapshot of the table; later writes are not visible in the result."""
        return self.read_by_key(lambda df: df)

    def read_by_key(self, key_filter: Filter) -> DataFrame:
        """Read the table with a filter on key columns pushed down below deduplication."""
        commits = self._live()
        df = key_filter(self._versions(commits))
        is_compacted = len(commits) == 1 and commits[0].label != _BATCH
        return _present(df if is_compacted else self._winners(df)).drop("_commit")

    def matching(self, values_df: DataFrame) -> Filter:
        """Build a filter that semi-joins this table's rows with ``values_df`` on all its columns.

        It prunes day partitions where possible and applies a Bloom filter before any shuffle.
        """
        can_prune = self._partitions and "day" in values_df.columns
        prune = (
            day_partition_filter(collect_distinct_days(values_df))
            if can_prune
            else lambda df: df
        )
        distinct_df = values_df.distinct()
        return lambda df: lookup(
            bloom_prefilter(prune(df), values_df),
            distinct_df,
            values_df.columns,
            "left_semi",
        )

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows that match ``keys_df``, which holds some or all of the key columns."""
        return self.read_by_key(self.matching(keys_df))

    def read_rivals(self, df: DataFrame) -> DataFrame:
        """Read existing rows that share a key with ``df``, from its earliest ``day`` onwards."""
        is_recent = F.col("day") >= F.lit(min(collect_distinct_days(df), default=None))
        key_filter = self.matching(df.select(*self.keys))
        return self.read_by_key(
            lambda existing_df: key_filter(existing_df.filter(is_recent))
        )

    def as_sql(self, *excluded_cols: str, where: str | None = None) -> str:
        """Build a SQL view query equivalent to :meth:`read`, without ``excluded_cols``.

        The shuffle is limited almost entirely to keys with multiple versions. With ``where``, the
        query behaves like :meth:`read_where` and instead shuffles the keys that may match.
        """
        commits = self._live()
        output_cols = [
            f"`{name}`"
            for name in self._versions(commits).columns[:-2]
            if name not in excluded_cols
        ]
        # Spark's partition discovery supports only one base directory per scan.
        scans = [[commit] for commit in commits] if self._partitions else [commits]
        versions_sql = " UNION ALL ".join(map(self._versions_sql, scans))
        keys = ", ".join(self.keys)
        order_by = ", ".join(
            f"{name} DESC" for name in [*self.version, "_commit", "_present"]
        )
        candidate_clause = (
            f"WHERE {where}" if where else "GROUP BY ALL HAVING count(*) > 1"
        )
        candidate_keys_sql = f"SELECT {keys} FROM ({versions_sql}) {candidate_clause}"
        prefilter_sql = partial(
            sieve_sql, versions_sql, candidate_keys_sql, self.keys, words=2**20
        )
        rank_expr = f"row_number() OVER (PARTITION BY {keys} ORDER BY {order_by})"
        ranked_sql = f"SELECT *, {rank_expr} AS n FROM ({prefilter_sql()})"
        if not where:
            ranked_sql += (
                f" UNION ALL SELECT *, 1 AS n FROM ({prefilter_sql(how='ANTI')})"
            )
        return f"""
            SELECT {", ".join(output_cols)} FROM ({ranked_sql})
            WHERE n = 1 AND _present AND ({where or "true"})
        """

    def candidates(self, row_filter: Filter) -> DataFrame:
        """Read matching rows without deduplication, so outdated versions may be included."""
        return row_filter(_present(self._versions(self._live()))).drop("_commit")

    def read_where(self, row_filter: Filter) -> DataFrame:
        """Return ``row_filter(self.read())`` for any filter, deduplicating only candidate keys.

        A filter on non-key columns can't be pushed below deduplication, because an outdated row
        might match. It is applied once to find candidate keys, then again to their latest versions.
        """
        return row_filter(
            self.read_keys(self.candidates(row_filter).select(*self.keys))
        )

    def superseded(self) -> list[str]:
        """List the directories that were superseded by compaction and are awaiting cleanup."""
        active_commits = self._live()
        return [
            commit.path
            for commit in self._commits.all()
            if commit not in active_commits
        ]

    def _live(self) -> list[Commit]:
        """Return the commits not superseded by compaction, oldest first."""
        active_commits: list[Commit] = []
        for commit in self._commits.all():
            if commit.label != _BATCH:
                active_commits = [
                    c for c in active_commits if c.number < int(commit.label)
                ]
            active_commits.append(commit)
        return active_commits

    def _sizes(self, commits: list[Commit]) -> list[int]:
        return [self._commits.size_in_bytes(commit) for commit in commits]

    def _merge(self, commits: list[Commit], whole: bool) -> None:
        """Compact ``commits`` into a single commit.

        A partial compaction keeps the latest row per key in each day partition, including
        tombstones, so that these still override rows in the remaining older commits.
        """
        partition_cols = [] if whole else self._partitions
        latest_df = self._winners(self._versions(commits), *partition_cols).drop(
            "_commit"
        )
        first = commits[0]
        replaces_from = str(first.number) if first.label == _BATCH else first.label
        with self._commits.write(replaces_from) as path:
            self._write(latest_df.filter("_present") if whole else latest_df, path)
        self._commits.retire(commits)

    def _versions(self, commits: list[Commit]) -> DataFrame:
        if not commits:
            raise FileNotFoundError(
                f"Nothing has been committed under {self._commits.root}."
            )
        if self._schema is None:
            schema_json = files.read_text(self.spark, f"{commits[-1].path}/{_SCHEMA}")
            self._schema = StructType.fromJson(json.loads(schema_json))
        dfs = [
            self._folder(c.path).selectExpr("*", f"{c.number} AS _commit")
            for c in commits
        ]
        return reduce(DataFrame.union, dfs)

    def _versions_sql(self, commits: list[Commit]) -> str:
        """Build single-scan SQL for :meth:`_versions`, parsing commit numbers from directory names."""
        root = files.escape_glob(files.qualify_path(self.spark, self._commits.root))
        dir_names = [commit.path.rpartition("/")[2] for commit in commits]
        relative_path = (
            f"substring_index(_metadata.file_path, '/', -{2 + len(self._partitions)})"
        )
        commit_number = f"bigint(substring_index({relative_path}, '-', 1))"
        # Spark logs a stack trace if its only path is a glob. The extra marker path adds no rows.
        marker_path = quoted(f"{root}/{dir_names[-1]}/{COMMIT_MARKER}")
        source = (
            f"parquet.`{root}/{{{','.join(dir_names)}}}` WITH (path = {marker_path})"
        )
        return f"SELECT *, {commit_number} AS _commit FROM {source}"

    def _folder(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(self._schema)
            .parquet(path)
            .select(*self._schema.names)
        )

    def _write(self, df: DataFrame, path: str) -> None:
        """Write the data and its schema, since an empty partitioned write creates no data files."""
        df.write.parquet(path, partitionBy=self._partitions)
        files.write_text(self.spark, f"{path}/{_SCHEMA}", df.schema.json())

    def _winners(self, versions_df: DataFrame, *partition_cols: str) -> DataFrame:
        keys = list(dict.fromkeys([*self.keys, *partition_cols]))
        return latest_per_key(versions_df, keys, [*self.version, "_commit", "_present"])


def day_partition_filter(days: Iterable[int]) -> Filter:
    """Build a filter that prunes a day-partitioned table to the given days."""
    predicate = F.col("day").isin(sorted(days))
    return lambda df: df.filter(predicate)


def collect_distinct_days(df: DataFrame) -> set[int]:
    """Collect the distinct ``day`` values to the driver, which is safe as cardinality is low."""
    return set(df.select(F.collect_set("day")).first()[0])


def _present(df: DataFrame) -> DataFrame:
    return df.filter("_present").drop("_present")
