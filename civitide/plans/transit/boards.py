"""Point-in-time arrival, departure and delay boards for transit stops."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitide.defaults import AS_OF, TIMEZONE
from civitide.functions.times import to_epoch_micros
from civitide.operators.transit import boards, delays
from civitide.operators.transit.feed import FEED_STOPS, get_recent_predictions
from civitide.plans import inputs
from civitide.sources.tables import read_table, read_tables

# 00:30 in the default time zone, when trips from the previous service day are still running.
AFTER_MIDNIGHT = datetime(2024, 1, 16, 5, 30, tzinfo=timezone.utc)


def next_scheduled_arrivals(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, zone: str = TIMEZONE
) -> DataFrame:
    """Return the next same-day scheduled departure for each route, direction and stop."""
    day_schedule_df = boards.build_day_schedule(
        *inputs.schedule(spark, data_dir), as_of, zone
    )
    return boards.next_scheduled_arrivals(day_schedule_df, as_of)


def next_predicted_arrivals(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the earliest upcoming main-branch prediction for each route and mapped stop."""
    predictions_df = get_recent_predictions(
        read_table(spark, data_dir, "arrival_messages"), as_of
    )
    feed_stops_df = inputs.current(spark, data_dir, FEED_STOPS)
    return boards.next_predicted_arrivals(predictions_df, feed_stops_df, as_of)


def current_arrival_delay(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    zone: str = TIMEZONE,
    positive_is_late: bool = False,
) -> DataFrame:
    """Build the delay board by comparing each stop's next predicted and next scheduled arrivals.

    The delay is scheduled minus predicted time. ``positive_is_late`` reverses the sign.
    """
    predicted_df = next_predicted_arrivals(spark, data_dir, as_of)
    scheduled_df = next_scheduled_arrivals(spark, data_dir, as_of, zone)
    board_df = boards.delay_board(
        predicted_df, scheduled_df, as_of, zone, positive_is_late
    )
    return boards.sort_delay_board(board_df)


def calendar_delay_board(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, zone: str = TIMEZONE
) -> DataFrame:
    """Build a point-in-time delay board for consumers that don't depend on the legacy rules.

    Uses only messages published by ``as_of``, follows the service calendar, and compares each
    vehicle's latest prediction with its own trip's schedule. Positive delays mean late.
    """
    messages_df, trips_df, stops_df = read_tables(
        spark, data_dir, "arrival_messages", "trips", "stops"
    )
    published_df = messages_df.filter(
        F.col("published_epoch_time") <= to_epoch_micros(as_of) // 1000
    )
    predictions_df = get_recent_predictions(
        published_df, as_of - delays.SAME_ARRIVAL_WINDOW
    )
    matched_df = inputs.match_to_latest_schedule(spark, data_dir, predictions_df, zone)
    services_df = inputs.read_active_services(spark, data_dir)
    board_df = delays.build_calendar_board(
        matched_df, trips_df, stops_df, services_df, as_of, zone
    )
    return board_df.orderBy(
        "route_short_name", "direction_id", "scheduled_at_local_time"
    )


def next_departures_by_calendar(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AFTER_MIDNIGHT,
    zone: str = TIMEZONE,
) -> DataFrame:
    """Return each stop's next departure by service calendar, handling holidays and overnight trips."""
    schedule_tables = inputs.schedule(spark, data_dir)
    services_df = inputs.read_active_services(spark, data_dir)
    return boards.next_departures_by_calendar(
        *schedule_tables, services_df, as_of, zone
    )
