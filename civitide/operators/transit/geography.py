"""Geospatial transit operators: shape geometries, scheduled positions and stop proximity."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitide.defaults import TIMEZONE
from civitide.functions.geo import metres_between, position
from civitide.functions.text import empty_to_null
from civitide.functions.times import to_local_date, seconds_since_local_midnight
from civitide.operators.joins import lookup
from civitide.operators.ordered import (
    following,
    collect_ordered_list,
    last_non_null_before,
    scan,
)
from civitide.operators.ranking import first_per_key
from civitide.operators.spatial import nearest_within, pairs_within
from civitide.operators.transit.calendar import filter_trips_running_on
from civitide.operators.transit.feed import get_feed_stop_positions
from civitide.operators.transit.timetable import (
    get_distinct_latest_extract,
    filter_latest_extract,
    sequence_block,
    timed_calls,
)
from civitide.scratch import materialize

_POINT_ORDER = ["shape_pt_sequence", "shape_pt_lat", "shape_pt_lon"]


def build_shape_geometries(shapes: DataFrame, trips: DataFrame) -> DataFrame:
    """Build an ordered ``path`` for each shape, with its length and trip count."""
    paths = collect_ordered_list(
        get_distinct_latest_extract(shapes).filter(
            " AND ".join(f"{name} IS NOT NULL" for name in _POINT_ORDER)
        ),
        keys=["shape_id"],
        order=_POINT_ORDER,
        block=sequence_block("shape_pt_sequence"),
        path=F.expr("struct(shape_pt_lat AS lat, shape_pt_lon AS lon)"),
    )
    coords = F.col("path").cast("array<struct<lat: double, lon: double>>")
    num_segments = F.size("path") - 1
    lengths = F.zip_with(
        F.slice(coords, 1, num_segments),
        F.slice(coords, 2, num_segments),
        metres_between,
    )
    trip_counts = (
        get_distinct_latest_extract(trips, "trip_id", "shape_id")
        .groupBy("shape_id")
        .count()
    )
    return paths.join(trip_counts, "shape_id", "left").select(
        "shape_id",
        "path",
        F.size("path").alias("point_count"),
        F.aggregate(lengths, F.lit(0.0), lambda acc, length: acc + length).alias(
            "length_metres"
        ),
        F.coalesce("count", F.lit(0)).alias("trip_count"),
    )


def interpolate_scheduled_positions(
    trips: DataFrame,
    stop_times: DataFrame,
    shapes: DataFrame,
    services: DataFrame,
    as_of: datetime,
    zone: str = TIMEZONE,
) -> DataFrame:
    """Interpolate the scheduled position of each of the day's trips in progress at ``as_of``.

    Distance along the shape is linearly interpolated by time between two stop times, and position
    by distance between two shape points. The position is null if the distance is outside the shape.
    """
    as_of_seconds = seconds_since_local_midnight(as_of, zone)
    stop_time = F.struct("seconds", "km")
    trip_progress = (
        timed_calls(filter_latest_extract(stop_times), seconds="departure_time")
        .selectExpr("trip_id", "seconds", "double(shape_dist_traveled) AS km")
        .dropna()
        .groupBy("trip_id")
        .agg(
            F.max(F.when(F.col("seconds") <= as_of_seconds, stop_time)).alias("start"),
            F.min(F.when(F.col("seconds") > as_of_seconds, stop_time)).alias("end"),
        )
        .dropna()
        .select(
            "trip_id", _interpolate("km", "seconds", F.lit(as_of_seconds)).alias("km")
        )
    )
    latest_trips = get_distinct_latest_extract(
        trips, "trip_id", "route_id", "service_id", "shape_id"
    )
    vehicles = filter_trips_running_on(
        latest_trips, services, to_local_date(as_of, zone)
    ).join(trip_progress, "trip_id")
    shape_points = first_per_key(
        filter_latest_extract(shapes).dropna(),
        ["shape_id", "shape_dist_traveled"],
        _POINT_ORDER,
    ).selectExpr(
        "shape_id",
        "double(shape_dist_traveled) AS km",
        "double(shape_pt_lat) AS lat",
        "double(shape_pt_lon) AS lon",
    )

    # Union and sort vehicles with their shape's points to avoid joining each to every point.
    # A point has a null trip_id, so it sorts before a vehicle at the same distance.
    shape_point = F.when(F.col("trip_id").isNull(), F.struct("km", "lat", "lon"))
    return (
        scan(
            materialize(vehicles.unionByName(shape_points, allowMissingColumns=True)),
            keys=["shape_id"],
            order=["km", "trip_id"],
            block=F.floor(F.col("km") * 2),
            start=last_non_null_before(shape_point),
            end=following(shape_point),
        )
        .filter("trip_id IS NOT NULL")
        .select(
            "trip_id",
            "route_id",
            F.col("km").alias("distance_km"),
            _interpolate("lat", "km", F.col("km")).alias("latitude"),
            _interpolate("lon", "km", F.col("km")).alias("longitude"),
        )
    )


def find_nearby_transfers(stops: DataFrame, radius_metres: float = 300.0) -> DataFrame:
    """Find pairs of boarding stops within ``radius_metres`` and flag those that share a station."""
    boarding_stops = (
        filter_latest_extract(stops)
        .filter("coalesce(location_type, 0) = 0")
        .select(
            "stop_id",
            empty_to_null("parent_station").alias("station"),
            position("stop_lat", "stop_lon").alias("position"),
        )
        .distinct()
    )
    return pairs_within(boarding_stops, "stop_id", radius_metres).selectExpr(
        "a.stop_id AS stop_id_a",
        "b.stop_id AS stop_id_b",
        "distance_metres",
        "(a.station = b.station) IS TRUE AS same_station",
    )


def match_unmapped_stops(
    feed_stops: DataFrame, stops: DataFrame, radius_metres: float = 150.0
) -> DataFrame:
    """Match each feed stop with a missing or unknown code to the nearest coded stop in range."""
    coded_stops = (
        filter_latest_extract(stops)
        .filter("stop_code IS NOT NULL")
        .select(
            "stop_id", "stop_code", position("stop_lat", "stop_lon").alias("position")
        )
    )
    known_codes = coded_stops.selectExpr("stop_code AS id").distinct()
    unmapped_stops = materialize(
        lookup(get_feed_stop_positions(feed_stops), known_codes, "id", "left_anti")
    )
    return nearest_within(
        unmapped_stops, coded_stops, radius_metres, ties=["stop_id"]
    ).select(
        "tag",
        F.when(F.col("id").isNull(), "no_id").otherwise("unknown_id").alias("problem"),
        "nearest.stop_id",
        "nearest.stop_code",
        "distance_metres",
    )


def _interpolate(y_field: str, x_field: str, x: Column) -> Column:
    """Linearly interpolate ``y_field`` at ``x_field == x`` between structs ``start`` and ``end``."""
    start, end = F.col("start"), F.col("end")
    fraction = F.try_divide(x - start[x_field], end[x_field] - start[x_field])
    return start[y_field] + (end[y_field] - start[y_field]) * fraction
