"""Streaming jobs that maintain monitoring tables for the arrival feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitide.functions.times import DAY, time_bucket_index
from civitide.operators.transit import monitoring
from civitide.operators.transit.feed import conform_predictions
from civitide.scratch import temporary_table
from civitide.sinks.keyed_table import KeyedTable

_SLOT_KEY = ["day", "slot", "vehicle"]


class RouteActivity:
    """Tracks message counts, vehicle counts and delivery lag per route and 15-minute window.

    Exact distinct counts are not additive, so the windows affected by a batch are recomputed from
    their stored deliveries.
    """

    name = "route_activity"

    def __init__(self, spark: SparkSession, root: str):
        window_keys = ["window_start", "route_id"]
        delivery_keys = ["day", *window_keys, "seq_no"]
        self.deliveries = KeyedTable(
            spark, f"{root}/deliveries", delivery_keys, by_day=True
        )
        self.windows = KeyedTable(spark, f"{root}/{self.name}", window_keys)

    def apply(self, messages: DataFrame) -> None:
        """Process one micro-batch of arrival messages."""
        predictions = conform_predictions(messages).valid
        upserted = self.deliveries.upsert(monitoring.deliveries(predictions))
        affected = self.deliveries.read_keys(upserted.select("day", *self.windows.keys))
        self.windows.upsert(monitoring.route_activity(affected))

    def read(self) -> DataFrame:
        """Return one row per route and window."""
        return self.windows.read()


class VehicleSessions:
    """Sessionizes each vehicle's sightings in the feed.

    A late message can extend a session at either end or merge two sessions. Stored sessions that
    overlap or are adjacent to a batch's time slots are therefore recomputed from their own slots
    and the batch's. A session is stored in every day partition it touches, so only the batch's
    partitions are scanned.
    """

    name = "vehicle_sessions"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap_seconds: int = monitoring.SESSION_GAP_SECONDS,
    ):
        self.gap_seconds = gap_seconds
        sighting_keys = ["day", "slot", "vehicle", "seen_at", "trip_tag"]
        self.sightings = KeyedTable(
            spark, f"{root}/sightings", sighting_keys, by_day=True
        )
        session_keys = ["day", "vehicle", "session_start"]
        self.sessions = KeyedTable(
            spark, f"{root}/{self.name}", session_keys, by_day=True
        )

    def apply(self, messages: DataFrame) -> None:
        """Process one micro-batch of arrival messages."""
        sightings = monitoring.sightings(
            conform_predictions(messages).valid, self.gap_seconds
        )
        slots = self.sightings.upsert(self._dated(sightings)).select(*_SLOT_KEY)
        if not self.sessions.exists():
            self.sessions.upsert(self._sessions_in(slots))
            return

        candidates = self._per_slot(
            self.sessions.read_keys(slots.select("day", "vehicle")), margin=1
        )
        matched = (
            candidates.join(slots, _SLOT_KEY, "left_semi")
            .drop("day", "slot")
            .distinct()
        )
        with temporary_table(matched) as affected:
            slots = slots.union(self._per_slot(affected).select(*_SLOT_KEY))
            self.sessions.upsert(
                self._sessions_in(slots), replacing=self._per_day(affected)
            )

    def read(self) -> DataFrame:
        """Return one row per vehicle and session, including open sessions."""
        is_start_day = F.col("day") == self._day_of(
            time_bucket_index("session_start", self.gap_seconds)
        )
        return self.sessions.read_by_key(lambda df: df.filter(is_start_day)).drop("day")

    def _sessions_in(self, slots: DataFrame) -> DataFrame:
        sightings = self.sightings.read_keys(slots)
        return self._per_day(monitoring.vehicle_sessions(sightings, self.gap_seconds))

    def _per_slot(self, sessions: DataFrame, margin: int = 0) -> DataFrame:
        slots = monitoring.session_slots(self.gap_seconds, margin)
        return self._dated(sessions.withColumn("slot", F.explode(slots)))

    def _per_day(self, sessions: DataFrame) -> DataFrame:
        days = F.transform(
            monitoring.session_slots(self.gap_seconds, margin=1), self._day_of
        )
        return sessions.withColumn("day", F.explode(F.array_distinct(days)))

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.withColumn("day", self._day_of(F.col("slot")))

    def _day_of(self, slot: Column) -> Column:
        return F.floor(slot * self.gap_seconds / DAY)
