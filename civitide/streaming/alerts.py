"""Live disruption alerts from the arrival and post streams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitide.defaults import TIMEZONE
from civitide.operators.conform import PersistFn
from civitide.operators.joins import lookup
from civitide.operators.social.feed import conform_posts
from civitide.operators.transit import conditions, delays, disruptions
from civitide.operators.transit.feed import conform_predictions
from civitide.scratch import temporary_tables
from civitide.session import run_concurrently
from civitide.sinks.feed_table import FeedTable
from civitide.sinks.keyed_table import (
    KeyedTable,
    collect_distinct_days,
    day_partition_filter,
)


class DisruptionAlerts:
    """Maintains a table of route-hours that are anomalous for their hour and weather.

    Arrivals are deduplicated per vehicle and stop visit, and posts across edits, however often or
    late they are delivered. All tables are partitioned by day. Each batch re-aggregates its own
    days and rescores the days whose baseline includes them, so alerts are updated or retracted as
    more data arrives. Spark keeps no streaming state.

    ``weather`` is the day-partitioned observation table, updated by its own stream. Each stop's
    nearest weather location is resolved once at startup. ``feed_stops`` and the scheduled
    ``offsets`` are read in every batch, so they should be materialized tables.
    """

    name = "disruption_alerts"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        feed_stops: DataFrame,
        offsets: DataFrame,
        weather: FeedTable,
        rules: disruptions.AlertRules = disruptions.AlertRules(),
        zone: str = TIMEZONE,
    ):
        def make_table(
            name: str, keys: list[str], version: Sequence[str] = ()
        ) -> KeyedTable:
            return KeyedTable(
                spark, f"{root}/{name}", ["day", *keys], version, by_day=True
            )

        self.spark = spark
        self.feed_stops = feed_stops
        self.offsets = offsets
        self.weather = weather
        self.rules = rules
        self.zone = zone
        reports = conditions.to_weather_reports(weather.read())
        self.stop_places = conditions.find_nearest_places(self.feed_stops, reports)
        self.arrivals = make_table(
            "arrivals", delays.ARRIVAL_KEY, disruptions.ARRIVAL_VERSION_COLUMNS
        )
        self.posts = make_table("route_posts", ["id"], disruptions.POST_VERSION_COLUMNS)
        self.hours = make_table("route_hours", disruptions.ROUTE_HOUR_KEY)
        self.alerts = make_table(self.name, disruptions.ROUTE_HOUR_KEY)

    @staticmethod
    def combine(arrival_messages: DataFrame, posts: DataFrame) -> DataFrame:
        """Union the two feeds into the single stream or batch that :meth:`apply` expects."""
        predictions = arrival_messages.select(F.struct("*").alias("prediction"))
        posts = posts.select(F.struct("*").alias("post"))
        return predictions.unionByName(posts, allowMissingColumns=True)

    def apply(self, batch: DataFrame) -> None:
        """Upsert a batch of messages, then re-aggregate and rescore the affected days."""
        predictions, posts = (
            batch.filter(f"{column} IS NOT NULL").select(f"{column}.*")
            for column in batch.columns
        )
        matched = delays.match_to_schedule(
            conform_predictions(predictions).valid,
            self.feed_stops,
            self.offsets,
            self.zone,
        )
        arrivals = disruptions.to_arrival_versions(matched, self.zone)
        posts = disruptions.to_post_versions(conform_posts(posts).valid, self.zone)
        writes = [
            lambda: collect_distinct_days(self.arrivals.upsert(arrivals)),
            lambda: collect_distinct_days(self.posts.upsert(posts)),
        ]
        affected_days = set.union(*run_concurrently(self.spark, writes))
        with temporary_tables() as persist:
            self._judge(affected_days, self._count(affected_days, persist), persist)

    def read(self) -> DataFrame:
        """Return one row per route and anomalous hour."""
        return self.alerts.read().drop("day")

    def _count(self, days: set[int], persist: PersistFn) -> DataFrame:
        observations = self.weather.table.read_by_key(
            day_partition_filter(_expand_days(days, 1, 1))
        )
        arrivals = conditions.with_weather(
            self.arrivals.read_by_key(day_partition_filter(days)).filter("is_settled"),
            self.stop_places,
            conditions.to_weather_reports(observations),
            at="scheduled_at",
        )
        posts = self.posts.read_by_key(day_partition_filter(days))
        signals = persist(
            disruptions.aggregate_hourly_signals(arrivals, posts, self.zone, persist)
        )
        stale = None
        if self.hours.exists():
            # A route has rows for all hours of a day or none, so only whole route-days go stale.
            active = signals.select("day", "route_short_name").distinct()
            stale = lookup(
                self.hours.candidates(day_partition_filter(days)),
                active,
                active.columns,
                "left_anti",
            )
        return self.hours.upsert(signals, replacing=stale)

    def _judge(
        self, updated_days: set[int], updated_signals: DataFrame, persist: PersistFn
    ) -> None:
        days = _expand_days(updated_days, 0, self.rules.history_days)
        unchanged_days = _expand_days(days, self.rules.history_days, 0) - updated_days
        signals = updated_signals.unionByName(
            self.hours.read_by_key(day_partition_filter(unchanged_days))
        )
        scored = day_partition_filter(days)(
            disruptions.score_signals(signals, self.rules, self.zone, persist)
        )
        existing = (
            self.alerts.read_by_key(day_partition_filter(days))
            if self.alerts.exists()
            else None
        )
        self.alerts.upsert(
            disruptions.raise_alerts(scored, self.rules), replacing=existing
        )


def _expand_days(days: set[int], before: int, after: int) -> set[int]:
    return {day + offset for day in days for offset in range(-before, after + 1)}
