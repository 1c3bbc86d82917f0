"""Data quality checks for the schedule: sequence order, referential integrity and extract diffs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitide.functions.text import is_non_empty
from civitide.operators.ordered import last_non_null_before, scan
from civitide.operators.transit.timetable import (
    get_distinct_latest_extract,
    filter_latest_extract,
    sequence_block,
)
from civitide.scratch import materialize


def find_sequence_violations(stop_times: DataFrame, shapes: DataFrame) -> DataFrame:
    """Find null or duplicate sequence numbers and non-increasing distances in trips and shapes."""

    def aggregate_by_sequence(
        df: DataFrame, source: str, id_column: str, sequence_column: str
    ) -> DataFrame:
        return (
            get_distinct_latest_extract(df)
            .groupBy(
                F.col(id_column).alias("path_id"),
                F.col(sequence_column).alias("sequence_no"),
            )
            .agg(
                F.count("*").alias("row_count"),
                F.min("shape_dist_traveled").alias("distance"),
                F.max("shape_dist_traveled").alias("farthest"),
            )
            .withColumn("source", F.lit(source))
        )

    positions = aggregate_by_sequence(
        stop_times, "stop_times", "trip_id", "stop_sequence"
    ).unionByName(
        aggregate_by_sequence(shapes, "shapes", "shape_id", "shape_pt_sequence")
    )
    has_sequence = F.col("sequence_no").isNotNull()
    violations = F.array(
        F.when(~has_sequence, "missing_sequence"),
        F.when(has_sequence & (F.col("row_count") > 1), "repeated_sequence"),
        F.when(F.expr("distance <= previous_distance"), "distance_not_increasing"),
    )
    return scan(
        materialize(positions),
        keys=["source", "path_id"],
        order=["sequence_no"],
        block=sequence_block("sequence_no"),
        previous_distance=last_non_null_before(F.when(has_sequence, F.col("farthest"))),
    ).select(
        "source",
        "path_id",
        "sequence_no",
        F.explode(F.array_compact(violations)).alias("problem"),
        "row_count",
        "distance",
        "previous_distance",
    )


def audit_referential_integrity(
    trips: DataFrame,
    stop_times: DataFrame,
    stops: DataFrame,
    routes: DataFrame,
    shapes: DataFrame,
    services: DataFrame,
    agencies: DataFrame,
) -> DataFrame:
    """Find orphaned foreign keys and unreferenced records that joins would silently drop.

    Rows are aggregated by key before the anti join, so hot or null keys can't skew it.
    """
    calls = get_distinct_latest_extract(stop_times)
    trips = get_distinct_latest_extract(
        trips, "trip_id", "route_id", "service_id", "shape_id"
    )
    stops = get_distinct_latest_extract(stops, "stop_id", "parent_station")
    routes = get_distinct_latest_extract(routes, "route_id", "agency_id")

    def find_unmatched_keys(
        rule: str, df: DataFrame, key: str, reference: DataFrame
    ) -> DataFrame:
        key_counts = df.groupBy(key).agg(F.count("*").alias("row_count"))
        return key_counts.join(
            reference.select(key).distinct(), key, "left_anti"
        ).select(
            F.lit(rule).alias("rule"), F.col(key).alias("offending_id"), "row_count"
        )

    def find_unmatched_optional_keys(
        rule: str, df: DataFrame, key: str, reference: DataFrame
    ) -> DataFrame:
        return find_unmatched_keys(rule, df.filter(is_non_empty(key)), key, reference)

    parents = stops.selectExpr("stop_id AS parent_station")
    violations = [
        find_unmatched_keys("unknown_trip", calls, "trip_id", trips),
        find_unmatched_keys("unknown_stop", calls, "stop_id", stops),
        find_unmatched_keys("unknown_route", trips, "route_id", routes),
        find_unmatched_keys("service_never_runs", trips, "service_id", services),
        find_unmatched_optional_keys(
            "unknown_shape", trips, "shape_id", filter_latest_extract(shapes)
        ),
        find_unmatched_optional_keys(
            "unknown_parent", stops, "parent_station", parents
        ),
        find_unmatched_optional_keys("unknown_agency", routes, "agency_id", agencies),
        find_unmatched_keys(
            "trip_without_calls", trips, "trip_id", filter_latest_extract(stop_times)
        ),
        find_unmatched_keys("route_without_trips", routes, "route_id", trips),
    ]
    return reduce(DataFrame.unionByName, violations)


def diff_latest_extracts(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return the trips that were added, removed or changed between the two latest extracts."""
    extract_time = F.col("extract_time")
    latest_time = trips.select(F.max(extract_time)).scalar()
    previous_time = (
        trips.filter(extract_time < latest_time).select(F.max(extract_time)).scalar()
    )

    def diff_by_trip(df: DataFrame, label: str) -> DataFrame:
        """Count each trip's distinct rows in each extract and flag trips whose rows differ."""
        data_columns = [name for name in df.columns if name != "extract_time"]
        return (
            df.filter((extract_time == latest_time) | (extract_time == previous_time))
            .withColumn("is_new", extract_time == latest_time)
            .groupBy(*data_columns)
            .agg(
                F.bool_or("is_new").alias("in_new"),
                F.bool_or(~F.col("is_new")).alias("in_old"),
            )
            .groupBy("trip_id")
            .agg(
                F.count_if("in_old").alias(f"old_{label}"),
                F.count_if("in_new").alias(f"new_{label}"),
                F.bool_or(F.expr("in_old <> in_new")).alias(f"{label}_differ"),
            )
        )

    change_type = (
        F.when(F.col("old_details") == 0, "added")
        .when(F.col("new_details") == 0, "removed")
        .otherwise("changed")
    )
    return (
        diff_by_trip(trips, "details")
        .join(diff_by_trip(stop_times, "calls"), "trip_id", "left")
        .fillna({"old_calls": 0, "new_calls": 0, "calls_differ": False})
        .filter("details_differ OR calls_differ")
        .select(
            "trip_id",
            change_type.alias("change"),
            F.when(change_type == "changed", F.col("details_differ")).alias(
                "details_changed"
            ),
            F.when(change_type == "changed", F.col("calls_differ")).alias(
                "calls_changed"
            ),
            "old_calls",
            "new_calls",
        )
    )
