"""Compute historical delays by comparing each prediction with its trip's scheduled time.

The feed does not report actual arrivals, so a trip's last prediction for a stop is used as a proxy
for the observed arrival. In this module, a positive delay always means late.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitide.defaults import TIMEZONE
from civitide.functions.times import (
    HOUR,
    clock_seconds,
    timestamp_literal,
    local_date,
    timestamp_from_local_time,
    seconds_between,
    to_local_timestamp,
    round_to_minutes,
)
from civitide.operators.joins import lookup
from civitide.operators.ranking import first_per_key, latest_per_key
from civitide.operators.transit.boards import delay_category
from civitide.operators.transit.timetable import (
    get_distinct_latest_extract,
    filter_latest_extract,
)

# Composite key identifying one vehicle arrival at one stop.
ARRIVAL_KEY = ["service_date", "trip_id", "stop_tag"]

# All predictions for an arrival fall within 24 hours of each other, plus a margin for DST.
SAME_ARRIVAL_WINDOW = timedelta(hours=26)


def get_scheduled_offsets(stops: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return the earliest valid arrival per trip and stop code, in seconds after midnight."""
    return (
        filter_latest_extract(stop_times)
        .select("trip_id", "stop_id", clock_seconds("arrival_time").alias("seconds"))
        .join(get_distinct_latest_extract(stops, "stop_id", "stop_code"), "stop_id")
        .groupBy("trip_id", "stop_code")
        .agg(F.min("seconds").alias("offset_seconds"))
        .dropna()
    )


def match_to_schedule(
    predictions: DataFrame,
    feed_stops: DataFrame,
    offsets: DataFrame,
    zone: str = TIMEZONE,
) -> DataFrame:
    """Join predictions to scheduled stop times, adding ``service_date`` and ``scheduled_at``.

    Unmatched predictions are dropped. The feed has no service date, so it is inferred as the date
    that puts the scheduled time within twelve hours of the predicted time.
    """
    stop_codes = feed_stops.selectExpr("tag AS stop_tag", "id AS stop_code")
    offset = F.col("offset_seconds")
    approx_noon = F.timestamp_seconds(
        F.unix_seconds("predicted_at") - offset + 12 * HOUR
    )
    midnight = F.unix_seconds(timestamp_from_local_time("service_date", 0, zone))
    return (
        predictions.withColumnsRenamed(
            {
                "trip_tag": "trip_id",
                "route_id": "route_short_name",
                "arriving_on_epoch_time": "predicted_at",
                "published_epoch_time": "published_at",
            }
        )
        .transform(lookup, stop_codes, "stop_tag")
        .transform(lookup, offsets, ["trip_id", "stop_code"])
        .withColumn("service_date", local_date(approx_noon, zone))
        .withColumn("scheduled_at", F.timestamp_seconds(midnight + offset))
        .withColumn("delay_seconds", seconds_between("scheduled_at", "predicted_at"))
    )


def get_final_predictions(matched: DataFrame) -> DataFrame:
    """Return the most recently published prediction for each arrival."""
    return latest_per_key(matched, ARRIVAL_KEY, ["published_at", "message_id"])


def compute_observed_delays(matched: DataFrame) -> DataFrame:
    """Return one row per arrival with its scheduled time, observed time and delay."""
    return get_final_predictions(matched).select(
        *ARRIVAL_KEY,
        "message_id",
        "route_short_name",
        "dir_tag",
        "vehicle",
        "scheduled_at",
        F.col("predicted_at").alias("observed_at"),
        "delay_seconds",
    )


def classify_punctuality() -> Column:
    """Map ``delay_seconds`` to the board's delay category: early if <= -330, delayed if >= 270."""
    return delay_category(round_to_minutes("delay_seconds"))


def build_trip_matched_board(matched: DataFrame, as_of: datetime) -> DataFrame:
    """Return the next arrival per route and stop, with its trip's latest predicted delay."""
    keys = ["route_short_name", "stop_tag"]
    return first_per_key(
        _get_upcoming_arrivals(matched, as_of), keys, ["predicted_at", "trip_id"]
    ).select(
        *keys,
        "trip_id",
        "vehicle",
        "scheduled_at",
        "predicted_at",
        round_to_minutes("delay_seconds").alias("delay_minutes"),
        classify_punctuality().alias("delay_category"),
    )


def build_calendar_board(
    matched: DataFrame,
    trips: DataFrame,
    stops: DataFrame,
    services: DataFrame,
    as_of: datetime,
    zone: str = TIMEZONE,
) -> DataFrame:
    """Return the next main-branch arrival per route, stop and direction, with its trip's delay.

    Includes only trips whose service is active in ``services`` on the arrival's service date.
    """
    latest_trips = get_distinct_latest_extract(
        trips, "trip_id", "service_id", "direction_id", "trip_headsign"
    )
    stop_positions = filter_latest_extract(stops).selectExpr(
        "stop_code", "stop_id", "stop_lat AS latitude", "stop_lon AS longitude"
    )
    keys = ["route_short_name", "stop_tag", "direction_id"]
    return (
        _get_upcoming_arrivals(matched, as_of)
        .filter("branch = route_short_name")
        .join(latest_trips, "trip_id")
        .transform(lookup, services, ["service_date", "service_id"], "left_semi")
        .transform(first_per_key, keys, ["predicted_at", "trip_id"])
        .transform(
            lookup,
            first_per_key(stop_positions, ["stop_code"], ["stop_id"]),
            "stop_code",
        )
        .select(
            *keys,
            "stop_code",
            F.col("stop_title").alias("stop_name"),
            "trip_id",
            "trip_headsign",
            to_local_timestamp("scheduled_at", zone).alias("scheduled_at_local_time"),
            to_local_timestamp("predicted_at", zone).alias("predicted_at_local_time"),
            round_to_minutes("delay_seconds").alias("delay_minutes"),
            round_to_minutes(
                seconds_between(timestamp_literal(as_of), "predicted_at")
            ).alias("arriving_in_minutes"),
            "latitude",
            "longitude",
            to_local_timestamp("published_at", zone).alias("published_local_time"),
            classify_punctuality().alias("delay_category"),
        )
    )


def _get_upcoming_arrivals(matched: DataFrame, as_of: datetime) -> DataFrame:
    """Return upcoming arrivals, using the latest prediction published at or before ``as_of``."""
    published = matched.filter(F.col("published_at") <= timestamp_literal(as_of))
    return get_final_predictions(published).filter(
        F.col("predicted_at") >= timestamp_literal(as_of)
    )
