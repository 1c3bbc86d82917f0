"""Real-time feed monitoring: message volume per route and vehicle sessionization."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitide.functions.times import DAY, MINUTE, time_bucket_index, time_bucket_start
from civitide.operators.joins import lookup

WINDOW_SECONDS = 15 * MINUTE

# A delivery is late when its publish-to-receive lag exceeds this threshold.
LATE_MILLIS = 5 * MINUTE * 1000

# An inactivity gap longer than this ends a vehicle's session.
SESSION_GAP_SECONDS = 20 * MINUTE


def deliveries(
    predictions: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return each valid delivery with its lag and the UTC day and window of its publish time."""
    window_start = time_bucket_start("published_epoch_time", window_seconds)
    return predictions.select(
        time_bucket_index(window_start, DAY).alias("day"),
        window_start.alias("window_start"),
        "route_id",
        "seq_no",
        "message_id",
        "vehicle",
        (F.unix_millis("received_at") - F.unix_millis("published_epoch_time")).alias(
            "lag_millis"
        ),
    )


def route_activity(
    delivery_events: DataFrame, late_threshold_millis: int = LATE_MILLIS
) -> DataFrame:
    """Compute exact counts of :func:`deliveries`, messages and vehicles per route and window."""
    return delivery_events.groupBy("route_id", "window_start").agg(
        F.count("*").alias("deliveries"),
        F.count_distinct("message_id").alias("messages"),
        F.count_distinct("vehicle").alias("vehicles"),
        F.count_if(F.col("lag_millis") > late_threshold_millis).alias(
            "late_deliveries"
        ),
        F.max("lag_millis").alias("max_lag_millis"),
    )


def sightings(
    predictions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return distinct vehicle reports with their timestamp, trip and time bucket (``slot``).

    A slot is ``gap_seconds`` long, so a vehicle's reports in one slot all belong to one session.
    """
    return predictions.select(
        time_bucket_index("published_epoch_time", gap_seconds).alias("slot"),
        "vehicle",
        F.col("published_epoch_time").alias("seen_at"),
        "trip_tag",
    ).distinct()


def session_slots(gap_seconds: int = SESSION_GAP_SECONDS, margin: int = 0) -> Column:
    """Return an array of the slots a session covers, padded by ``margin`` slots on each side."""
    first_slot, last_slot = (
        time_bucket_index(bound, gap_seconds)
        for bound in ("session_start", "session_end")
    )
    return F.sequence(first_slot - margin, last_slot + margin)


def vehicle_sessions(
    reports: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each vehicle's :func:`sightings`, splitting on gaps longer than ``gap_seconds``.

    Reports are pre-aggregated by slot, so the window only sorts each vehicle's slots (72 per day
    by default).
    """
    vehicle_window = Window.partitionBy("vehicle").orderBy("slot")
    inactivity_millis = F.unix_millis("first_at") - F.unix_millis(
        F.lag("last_at").over(vehicle_window)
    )
    is_same_session = (inactivity_millis <= gap_seconds * 1000).eqNullSafe(True)
    slots = (
        reports.groupBy("vehicle", "slot")
        .agg(F.min("seen_at").alias("first_at"), F.max("seen_at").alias("last_at"))
        .withColumn("start", F.when(~is_same_session, F.col("first_at")))
        .select(
            "vehicle",
            "slot",
            F.max("start").over(vehicle_window).alias("session_start"),
        )
    )
    return (
        lookup(reports, slots, ["vehicle", "slot"])
        .groupBy("vehicle", "session_start")
        .agg(
            F.max("seen_at").alias("session_end"),
            F.count_distinct("seen_at").alias("reports"),
            F.count_distinct("trip_tag").alias("trips"),
        )
    )
