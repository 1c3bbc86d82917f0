"""Operators that select the current timetable and fill in values GTFS leaves implicit.

Schedule tables hold multiple extracts and may contain duplicate rows. Functions here and in the
sibling modules accept the unfiltered tables and select the latest extract themselves.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitide.functions.text import empty_to_null
from civitide.functions.times import clock_seconds
from civitide.operators.fence import with_fenced
from civitide.operators.joins import lookup
from civitide.operators.ordered import (
    following,
    last_non_null_before,
    count_after,
    count_before,
    scan,
)
from civitide.scratch import materialize

# GTFS default values for empty fields.
_GTFS_DEFAULTS = {
    "pickup_type": "0",
    "drop_off_type": "0",
    "route_color": "FFFFFF",
    "route_text_color": "000000",
}


def filter_latest_extract(df: DataFrame) -> DataFrame:
    """Return the rows with the latest ``extract_time``, including duplicates.

    The maximum is a scalar subquery, which Spark pushes down to the scan once it is evaluated.
    """
    return df.filter(F.col("extract_time") == df.select(F.max("extract_time")).scalar())


def get_distinct_latest_extract(df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest extract's distinct rows, or its distinct values of ``columns`` if given."""
    return filter_latest_extract(df).select(*(columns or ["*"])).distinct()


def timed_calls(stop_times: DataFrame, **time_cols: str) -> DataFrame:
    """Parse the given clock times as seconds after midnight, dropping rows where any is invalid."""
    parsed = with_fenced(
        stop_times,
        {name: clock_seconds(source_col) for name, source_col in time_cols.items()},
    )
    return parsed.dropna(subset=list(time_cols))


def sequence_block(sequence_col: str) -> Column:
    """Bucket sequence numbers into blocks of 1,024 for ordered scans along a trip or shape."""
    return F.shiftright(sequence_col, 10)


def compute_trip_spans(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Add each trip's first valid departure and last valid arrival; drop trips missing either."""
    spans = (
        filter_latest_extract(stop_times)
        .groupBy("trip_id")
        .agg(
            F.min(clock_seconds("departure_time")).alias("start_seconds"),
            F.max(clock_seconds("arrival_time")).alias("end_seconds"),
        )
    )
    return trips.join(spans.dropna(), "trip_id")


def resolve_station_hierarchy(stops: DataFrame) -> DataFrame:
    """Resolve each stop's root ancestor and inherited wheelchair boarding code.

    The hierarchy has at most three levels: boarding area, platform and station. The inherited code
    is the first one from the stop upwards that is neither null nor 0.
    """
    latest_stops = get_distinct_latest_extract(
        stops,
        "stop_id",
        "location_type",
        "parent_station",
        "stop_timezone",
        "wheelchair_boarding",
    )
    node = F.struct(
        "stop_id",
        empty_to_null("parent_station").alias("parent"),
        empty_to_null("stop_timezone").alias("zone"),
        F.nullif("wheelchair_boarding", F.lit(0)).alias("code"),
    )
    hierarchy = latest_stops.select("stop_id", "location_type", node.alias("own"))
    for child, parent in (("own", "middle"), ("middle", "top")):
        parents = latest_stops.select(
            F.col("stop_id").alias("_parent"), node.alias(parent)
        )
        hierarchy = hierarchy.withColumn("_parent", F.col(child)["parent"])
        hierarchy = hierarchy.join(parents, "_parent", "left")
    root = F.coalesce("top", "middle", "own")
    return hierarchy.select(
        "stop_id",
        F.coalesce("location_type", F.lit(0)).alias("location_type"),
        root["stop_id"].alias("top_stop_id"),
        root["zone"].alias("stop_timezone"),
        F.coalesce("own.code", "middle.code", "top.code", F.lit(0)).alias(
            "wheelchair_boarding"
        ),
    )


def inherit_station_attributes(stops: DataFrame, agencies: DataFrame) -> DataFrame:
    """Apply :func:`resolve_station_hierarchy`, defaulting to the first agency's time zone."""
    agency_zone = agencies.select(F.min_by("agency_timezone", "line_no")).scalar()
    return resolve_station_hierarchy(stops).withColumn(
        "stop_timezone", F.coalesce("stop_timezone", agency_zone)
    )


def denormalize_stop_times(
    trips: DataFrame, stop_times: DataFrame, stops: DataFrame, routes: DataFrame
) -> DataFrame:
    """Join each stop time to its trip, stop and route. A stop's headsign overrides the trip's."""
    route_trips = get_distinct_latest_extract(
        trips, "trip_id", "route_id", "service_id", "direction_id", "trip_headsign"
    ).join(
        get_distinct_latest_extract(
            routes, "route_id", "route_short_name", "route_color", "route_text_color"
        ),
        "route_id",
    )
    return (
        get_distinct_latest_extract(stop_times)
        .join(route_trips, "trip_id")
        .join(
            get_distinct_latest_extract(stops, "stop_id", "stop_code", "stop_name"),
            "stop_id",
        )
        .select(
            "trip_id",
            "stop_sequence",
            "stop_id",
            "stop_code",
            "stop_name",
            "route_id",
            "route_short_name",
            "service_id",
            "direction_id",
            "arrival_time",
            "departure_time",
            F.coalesce(empty_to_null("stop_headsign"), "trip_headsign").alias(
                "headsign"
            ),
            *[
                F.coalesce(empty_to_null(field), F.lit(default)).alias(field)
                for field, default in _GTFS_DEFAULTS.items()
            ],
        )
    )


def interpolate_departures(stop_times: DataFrame) -> DataFrame:
    """Return ``departure_seconds`` for each stop time, with the method used in ``basis``.

    A missing time between two timepoints is interpolated by distance if the three distances
    strictly increase, and otherwise by position in the trip. Rows with a null or duplicate
    sequence number cannot be ordered and are dropped.
    """
    valid_stop_times = materialize(
        get_distinct_latest_extract(stop_times)
        .filter("stop_sequence IS NOT NULL")
        .groupBy("trip_id", "stop_sequence")
        .agg(
            F.count("*").alias("sharers"),
            F.min("stop_id").alias("stop_id"),
            F.min(clock_seconds("departure_time")).cast("double").alias("seconds"),
            F.min("shape_dist_traveled").cast("double").alias("km"),
        )
        .filter("sharers = 1")
    )
    timepoint = F.when(
        F.col("seconds").isNotNull(), F.struct("stop_sequence", "seconds", "km")
    )
    scan_kwargs = {"order": ["stop_sequence"], "block": sequence_block("stop_sequence")}
    trips_with_gaps = (
        valid_stop_times.filter("seconds IS NULL").select("trip_id").distinct()
    )
    untimed_stops = materialize(
        lookup(valid_stop_times, trips_with_gaps, "trip_id", "left_semi")
        .transform(
            scan,
            ["trip_id"],
            **scan_kwargs,
            start=last_non_null_before(timepoint),
            end=following(timepoint),
        )
        .filter("seconds IS NULL")
        .withColumn("gap", F.col("start.stop_sequence"))
    )
    ranked_stops = scan(
        untimed_stops,
        ["trip_id", "gap"],
        **scan_kwargs,
        behind=count_before(),
        ahead=count_after(),
    )

    use_distance = F.expr("start.km < km AND km < end.km")
    fraction = F.when(
        use_distance, F.expr("try_divide(km - start.km, end.km - start.km)")
    ).otherwise(F.expr("(behind + 1) / (behind + ahead + 2)"))
    estimate = F.col("start.seconds") + F.expr("end.seconds - start.seconds") * fraction
    basis = (
        F.when(estimate.isNull(), "none")
        .when(use_distance, "distance")
        .otherwise("position")
    )

    def select_output(df: DataFrame, seconds: Column, basis: Column) -> DataFrame:
        columns = (seconds.alias("departure_seconds"), basis.alias("basis"))
        return df.select("trip_id", "stop_sequence", "stop_id", *columns)

    known_departures = select_output(
        valid_stop_times.filter("seconds IS NOT NULL"), F.col("seconds"), F.lit("given")
    )
    return known_departures.unionByName(select_output(ranked_stops, estimate, basis))
