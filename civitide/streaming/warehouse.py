"""SQL views that are published once and stay current with the streams and the as-of time."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civitide.defaults import TIMEZONE
from civitide.operators.conform import Feed
from civitide.operators.social.feed import POSTS
from civitide.operators.transit.feed import PREDICTIONS
from civitide.schemas import RAW_TABLES
from civitide.scratch import cached_on_disk, materialize
from civitide.session import run_concurrently
from civitide.sinks.feed_table import FeedTable
from civitide.sinks.report_views import as_of_sql, build_report_view_queries
from civitide.sinks.warehouse import (
    FEED_TABLE_NAMES,
    NAMESPACES,
    define_views,
    register_tables,
)
from civitide.streaming import runner

# Maps each streamed raw table to its feed.
LIVE_FEEDS = {"arrival_messages": PREDICTIONS, "posts": POSTS}

# Predicted arrivals at or after the as-of time, which are the only ones the boards need.
_UPCOMING_ARRIVALS_TABLE = "upcoming_next_vehicle_arrival"

# The delay board, and the two views that it joins.
_DELAY_BOARD_VIEW = "reporting_current_arrival_delay"
_BOARD_VIEWS = (
    "reporting_next_scheduled_arrivals",
    "reporting_next_predicted_arrivals",
)

# Views that depend on neither a stream nor the as-of time.
_PROFILE_VIEWS = ("reporting_route_stop_profile", "reporting_route_trip_profile")


class PublishedFeed(FeedTable):
    """A feed's keyed table, published as a SQL view.

    The view points to the table's committed directories and is replaced atomically after each
    batch, so readers see every committed batch and never a partial one.

    ``filtered_views`` maps additional view names to SQL predicates. Reading one of these avoids
    the full-history shuffle that the same filter on the main view would cause.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        feed: Feed,
        namespace: str,
        filtered_views: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, root, feed)
        self.namespace = namespace
        self.parts = filtered_views or {}

    def apply(self, messages: DataFrame) -> DataFrame:
        """Upsert a batch and refresh the views."""
        batch = super().apply(messages)
        self.show()
        return batch

    def show(self) -> None:
        """Redefine the views to point to the table's current state."""
        filters = {FEED_TABLE_NAMES[self.feed]: None, **self.parts}
        queries = {
            name: self.table.as_sql(*self.feed.hidden, where=filters[name])
            for name in filters
        }
        define_views(self.spark, queries, self.namespace)


class LiveWarehouse:
    """The seven report views over a loaded schedule and the live prediction and post tables."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        zone: str = TIMEZONE,
        namespace: str = NAMESPACES[0],
    ):
        self.spark = spark
        self.root = root
        self.namespace = namespace
        now_sql = f"(SELECT now FROM {namespace}.clock)"
        self.views = build_report_view_queries(
            namespace, now_sql, zone, _UPCOMING_ARRIVALS_TABLE
        )
        filtered_views = {
            PREDICTIONS: {
                _UPCOMING_ARRIVALS_TABLE: f"arriving_on_epoch_time >= {now_sql}"
            }
        }
        self.feeds = {
            name: PublishedFeed(spark, root, feed, namespace, filtered_views.get(feed))
            for name, feed in LIVE_FEEDS.items()
        }
        self._as_of: datetime | None = None
        self._profiles: dict[tuple[str, frozenset[str]], DataFrame] = {}

    def publish(
        self, tables: Mapping[str, DataFrame], as_of: datetime | None = None
    ) -> None:
        """Register the loaded ``tables``, the live tables (created empty if new) and the views."""
        register_tables(self.spark, tables, self.root, self.namespace)
        self.set_clock(as_of)
        for name, feed in self.feeds.items():
            if feed.table.exists():
                feed.show()
            else:
                feed.apply(self.spark.read.schema(RAW_TABLES[name]).parquet())
        define_views(self.spark, self.views, self.namespace)

    def set_clock(self, as_of: datetime | None) -> None:
        """Set the boards' as-of time. If None, they use the current time at each query."""
        define_views(
            self.spark, {"clock": f"SELECT {as_of_sql(as_of)} AS now"}, self.namespace
        )
        self._as_of = as_of

    def follow(
        self, streams: Mapping[str, DataFrame], trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start upserting the streams of the raw tables in :data:`LIVE_FEEDS`."""
        return [
            runner.start(streams[name], self.feeds[name], self.root, trigger_interval)
            for name in streams
        ]

    def reading(self) -> dict[str, DataFrame]:
        """Read each view from the catalog and return a materialized snapshot of it.

        The delay board is read last so it can reuse the cached views that it joins. Without a
        fixed as-of time those results would be stale by then, so it recomputes them.
        """
        views = {
            name: self.spark.table(f"{self.namespace}.{name}") for name in self.views
        }
        independent_views = [name for name in views if name != _DELAY_BOARD_VIEW]
        with cached_on_disk(
            [views[name] for name in _BOARD_VIEWS] if self._as_of else []
        ):
            writes = [
                partial(self._write_down, name, views[name])
                for name in independent_views
            ]
            snapshots = dict(
                zip(independent_views, run_concurrently(self.spark, writes))
            )
            snapshots[_DELAY_BOARD_VIEW] = materialize(views[_DELAY_BOARD_VIEW])
        return {name: snapshots[name] for name in views}

    def _write_down(self, name: str, view: DataFrame) -> DataFrame:
        """Materialize a view. Profiles are cached until their definition or input files change."""
        if name not in _PROFILE_VIEWS:
            return materialize(view)
        (definition,) = self.spark.sql(
            f"SHOW CREATE TABLE {self.namespace}.{name}"
        ).first()
        cache_key = definition, frozenset(view.inputFiles())
        if cache_key not in self._profiles:
            self._profiles[cache_key] = materialize(view)
        return self._profiles[cache_key]


def count_view_changes(
    current: Mapping[str, DataFrame], previous: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each view's total rows (``row_count``) and those not in ``previous`` (``new_rows``).

    Views with no previous snapshot, or whose snapshot was reused, are counted without a diff.
    """

    def hash_rows(views: Mapping[str, DataFrame], is_current: bool) -> list[DataFrame]:
        json_options = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}
        row_hash = F.unhex(F.sha2(F.to_json(F.struct("*"), json_options), 256)).alias(
            "row"
        )
        current_flag = F.lit(is_current).alias("is_current")
        return [
            views[name].select(F.lit(name).alias("view_name"), row_hash, current_flag)
            for name in views
        ]

    spark = next(iter(current.values())).sparkSession
    placeholders = spark.range(1).select(
        F.explode(F.lit(list(current))), F.lit(b""), F.lit(False)
    )
    before = {name: df for name, df in previous.items() if df is not current.get(name)}
    after = {name: df for name, df in current.items() if name in before}
    diff_counts = (
        reduce(
            DataFrame.union,
            [*hash_rows(after, True), *hash_rows(before, False), placeholders],
        )
        .toDF("view_name", "row", "is_current")
        .groupBy("view_name", "row")
        .agg(
            F.count_if("is_current").alias("times"),
            F.every("is_current").alias("is_new"),
        )
        .drop("row")
    )
    count_only_dfs = [
        df.select(F.lit(name), F.lit(1), F.lit(name not in previous))
        for name, df in current.items()
        if name not in after
    ]
    return (
        reduce(DataFrame.union, [diff_counts, *count_only_dfs])
        .groupBy("view_name")
        .agg(
            F.sum("times").alias("row_count"),
            F.expr("sum(IF(is_new, times, 0)) AS new_rows"),
        )
    )
