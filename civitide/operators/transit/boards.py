"""Departure boards: next scheduled departures, next predicted arrivals and their delays."""

from datetime import date, datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitide.defaults import TIMEZONE
from civitide.functions import ColumnOrName, column
from civitide.functions.times import (
    DAY,
    HOUR,
    to_local_date,
    timestamp_literal,
    timestamp_from_local_time,
    seconds_between,
    seconds_since_local_midnight,
    to_local_timestamp,
    round_to_minutes,
)
from civitide.operators.fence import with_fenced
from civitide.operators.joins import lookup
from civitide.operators.ranking import first_per_key, latest_per_key
from civitide.operators.transit.calendar import filter_trips_running_on
from civitide.operators.transit.timetable import (
    get_distinct_latest_extract,
    filter_latest_extract,
    timed_calls,
)

# Fallback service IDs for Monday to Sunday, used when no calendar is provided.
DEFAULT_SERVICES_BY_WEEKDAY = ("1", "1", "1", "1", "1", "2", "3")

# Display labels by route type code.
ROUTE_TYPES = {"0": "streetcar", "1": "subway", "3": "bus"}

# Delay thresholds in minutes: early if < EARLY_BELOW, delayed if >= DELAYED_FROM.
EARLY_BELOW, DELAYED_FROM = -5, 5


def delay_category(
    minutes: ColumnOrName,
    early_below: int = EARLY_BELOW,
    delayed_from: int = DELAYED_FROM,
) -> Column:
    """Classify a delay as ``early``, ``on-time`` or ``delayed``. Null is treated as on time."""
    minutes = column(minutes)
    return (
        F.when(minutes < early_below, "early")
        .when(minutes >= delayed_from, "delayed")
        .otherwise("on-time")
    )


def route_type_label(code: ColumnOrName) -> Column:
    """Map a route type code to its label in :data:`ROUTE_TYPES`, or null if unknown."""
    return F.coalesce(
        *[F.when(column(code) == key, label) for key, label in ROUTE_TYPES.items()]
    )


class DaySchedule(NamedTuple):
    """One day's remaining stop times, with all distinct versions of the stops and routes."""

    calls: DataFrame
    stops: DataFrame
    routes: DataFrame


def build_day_schedule(
    trips: DataFrame,
    stop_times: DataFrame,
    stops: DataFrame,
    routes: DataFrame,
    as_of: datetime,
    zone: str = TIMEZONE,
    services: DataFrame | None = None,
    overnight: bool = False,
) -> DaySchedule:
    """Build the schedule from ``as_of`` onward, reusable for the rest of the same local day.

    Uses all extracts in the input tables. By default, the service is selected by weekday and times
    at or after 24:00:00 are ignored. Pass the calendar's active ``services`` to handle holidays,
    and set ``overnight`` to include trips that run past midnight, including the previous day's.
    """
    trip_versions = trips.select(
        "trip_id", "route_id", "service_id", "direction_id", "trip_headsign"
    ).distinct()
    stop_versions = stops.selectExpr(
        "stop_id",
        "stop_code",
        "stop_name",
        "stop_lon AS longitude",
        "stop_lat AS latitude",
    ).distinct()
    route_versions = routes.select(
        "route_id",
        "route_short_name",
        "route_long_name",
        route_type_label("route_type").alias("route_type"),
    ).distinct()
    departures = _get_upcoming_stop_times(
        trip_versions, stop_times, as_of, zone, services, overnight
    )
    return DaySchedule(departures, stop_versions, route_versions)


def next_scheduled_arrivals(schedule: DaySchedule, as_of: datetime) -> DataFrame:
    """Return the next departure per route name, direction and stop code, sorted latest first."""
    # Stop time columns precede stop and route columns in the sort order, so stop times can be
    # deduplicated by route, direction and stop before joining the other two tables.
    departure_order = ["scheduled_at", "stop_sequence", "trip_headsign"]
    tie_breakers = [
        "route_long_name",
        "stop_name",
        "longitude",
        "latitude",
        "route_type",
    ]
    display_keys = ["route_short_name", "direction_id", "stop_code"]
    return (
        schedule.calls.filter(F.col("scheduled_at") >= timestamp_literal(as_of))
        .transform(
            first_per_key, ["route_id", "direction_id", "stop_id"], departure_order
        )
        .join(schedule.stops, "stop_id")
        .join(schedule.routes, "route_id")
        .transform(first_per_key, display_keys, departure_order + tie_breakers)
        .select(
            "route_short_name",
            "route_long_name",
            "direction_id",
            "trip_headsign",
            "stop_code",
            "stop_name",
            "stop_sequence",
            F.col("scheduled_at").alias("scheduled_at_utc_time"),
            "longitude",
            "latitude",
            "route_type",
        )
        .orderBy(F.desc("scheduled_at_utc_time"))
    )


def next_departures_by_calendar(
    trips: DataFrame,
    stop_times: DataFrame,
    stops: DataFrame,
    routes: DataFrame,
    services: DataFrame,
    as_of: datetime,
    zone: str = TIMEZONE,
) -> DataFrame:
    """Return the next departure per route, direction and stop in the latest extract.

    Uses the calendar's active ``services`` and includes the previous day's overnight trips.
    """
    latest_trips = get_distinct_latest_extract(
        trips, "trip_id", "route_id", "service_id", "direction_id"
    )
    keys = ["route_id", "direction_id", "stop_id"]
    return (
        _get_upcoming_stop_times(
            latest_trips,
            filter_latest_extract(stop_times),
            as_of,
            zone,
            services,
            overnight=True,
        )
        .transform(first_per_key, keys, ["scheduled_at", "service_date", "trip_id"])
        .join(get_distinct_latest_extract(stops, "stop_id", "stop_code"), "stop_id")
        .join(
            get_distinct_latest_extract(routes, "route_id", "route_short_name"),
            "route_id",
        )
        .select(
            *keys,
            "route_short_name",
            "stop_code",
            "trip_id",
            "service_date",
            "scheduled_at",
            seconds_between(timestamp_literal(as_of), "scheduled_at").alias(
                "wait_seconds"
            ),
        )
    )


def filter_upcoming_predictions(predictions: DataFrame, as_of: datetime) -> DataFrame:
    """Filter to predictions with an arrival time at or after ``as_of``."""
    return predictions.filter(
        F.col("arriving_on_epoch_time") >= timestamp_literal(as_of)
    )


def next_predicted_arrivals(
    predictions: DataFrame,
    feed_stops: DataFrame,
    as_of: datetime,
    latest_per_trip: bool = False,
) -> DataFrame:
    """Return the earliest upcoming main-branch prediction for each route and mapped stop.

    By default, the earliest arrival is selected regardless of message age. ``latest_per_trip``
    first deduplicates to the most recently published prediction per trip and stop, dropping
    superseded ones. It also excludes predictions published after ``as_of`` and treats runs of the
    same trip on different days separately.
    """
    if latest_per_trip:
        day_offset = F.round(
            seconds_between(timestamp_literal(as_of), "arriving_on_epoch_time") / DAY
        )
        published = predictions.filter(
            F.col("published_epoch_time") <= timestamp_literal(as_of)
        )
        predictions = latest_per_key(
            published.withColumn("days_away", day_offset),
            ["route_id", "stop_tag", "trip_tag", "days_away"],
            ["published_epoch_time", "message_id"],
        )
    earliest = first_per_key(
        filter_upcoming_predictions(predictions, as_of).filter("branch = route_id"),
        ["route_id", "stop_tag"],
        ["arriving_on_epoch_time", F.desc("published_epoch_time"), "message_id"],
    )
    mapped_stops = feed_stops.filter("id IS NOT NULL").withColumn(
        "stop_tag", F.col("tag")
    )
    return (
        lookup(earliest, mapped_stops, "stop_tag")
        .selectExpr(
            "id AS stop_id",
            "route_id AS route_short_name",
            "route_title AS route_long_name",
            "stop_tag",
            "stop_title AS stop_name",
            "trip_tag",
            "vehicle AS vehicle_number",
            "arriving_on_epoch_time",
            "published_epoch_time",
            "arriving_in_minutes",
            "arriving_in_seconds",
            "tag",
            "id",
            "longitude",
            "latitude",
            "name",
        )
        .orderBy(F.desc("published_epoch_time"))
    )


def delay_board(
    predicted: DataFrame,
    scheduled: DataFrame,
    as_of: datetime,
    zone: str = TIMEZONE,
    positive_is_late: bool = False,
) -> DataFrame:
    """Compare each stop's next predicted arrival with its next scheduled one, per direction.

    The join is not on trip, so the two may be different vehicles. **By default the delay is
    scheduled minus predicted**, for backward compatibility: a vehicle ten minutes late shows -10
    and ``early``. Set ``positive_is_late`` to use predicted minus scheduled.
    """
    predictions = predicted.selectExpr(
        "route_short_name",
        "stop_id AS stop_code",
        "stop_tag",
        "stop_name",
        "arriving_on_epoch_time AS predicted_at",
        "published_epoch_time",
    )
    minutes_late = round_to_minutes(
        seconds_between("scheduled_at_utc_time", "predicted_at")
    )
    wait_minutes = round_to_minutes(
        seconds_between(timestamp_literal(as_of), "predicted_at")
    )
    return (
        predictions.join(scheduled.drop("stop_name"), ["route_short_name", "stop_code"])
        .select(
            "route_short_name",
            "stop_tag",
            "stop_code",
            "direction_id",
            "stop_name",
            "trip_headsign",
            to_local_timestamp("scheduled_at_utc_time", zone).alias(
                "scheduled_at_local_time"
            ),
            to_local_timestamp("predicted_at", zone).alias("predicted_at_local_time"),
            "stop_sequence",
            (minutes_late if positive_is_late else -minutes_late).alias(
                "delay_minutes"
            ),
            wait_minutes.alias("arriving_in_minutes"),
            "latitude",
            "longitude",
            to_local_timestamp("published_epoch_time", zone).alias(
                "published_local_time"
            ),
        )
        .withColumn("delay_category", delay_category("delay_minutes"))
    )


def sort_delay_board(board: DataFrame) -> DataFrame:
    """Sort the delay board by route name (lexicographically), direction and stop sequence."""
    sort_columns = ("route_short_name", "direction_id", "stop_sequence")
    return board.orderBy(*map(F.asc_nulls_last, sort_columns))


def _get_upcoming_stop_times(
    trips: DataFrame,
    stop_times: DataFrame,
    as_of: datetime,
    zone: str,
    services: DataFrame | None,
    overnight: bool,
) -> DataFrame:
    """Return active trips' stop times departing at or after ``as_of``, with ``scheduled_at``."""

    def get_active_trips(day: date) -> DataFrame:
        if services is None:
            active_trips = trips.filter(
                F.col("service_id") == DEFAULT_SERVICES_BY_WEEKDAY[day.weekday()]
            )
        else:
            active_trips = filter_trips_running_on(trips, services, day)
        return active_trips.withColumn("service_date", F.lit(day))

    today = to_local_date(as_of, zone)
    service_dates = [today, today - timedelta(days=1)] if overnight else [today]
    seconds = F.col("seconds")
    # Filter before the join: a stop time that has passed for today's service has also passed for
    # yesterday's. The margin allows for DST transitions; the exact timestamp is filtered below.
    departures = timed_calls(stop_times, seconds="departure_time").filter(
        seconds >= seconds_since_local_midnight(as_of, zone) - 2 * HOUR
    )
    return (
        (departures if overnight else departures.filter(seconds < DAY))
        .select("trip_id", "stop_id", "stop_sequence", seconds)
        .join(
            reduce(DataFrame.unionByName, map(get_active_trips, service_dates)),
            "trip_id",
        )
        .transform(
            with_fenced,
            {"scheduled_at": timestamp_from_local_time("service_date", seconds, zone)},
        )
        .filter(F.col("scheduled_at") >= timestamp_literal(as_of))
    )
