"""Scheduled service levels and fleet requirements for the latest timetable.

A clock time has fewer than 360,000 distinct values. Pre-aggregating to one row per group and clock
time therefore bounds the size of a window partition, even for a skewed key.
"""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitide.functions.text import is_non_empty
from civitide.functions.times import DAY, HOUR, MINUTE
from civitide.operators.joins import lookup
from civitide.operators.ordered import max_before, last_non_null_before, scan
from civitide.operators.transit.boards import DEFAULT_SERVICES_BY_WEEKDAY
from civitide.operators.transit.timetable import (
    get_distinct_latest_extract,
    filter_latest_extract,
    timed_calls,
    compute_trip_spans,
)
from civitide.scratch import materialize_measured
from civitide.session import run_concurrently

_PROFILE_PERIOD_SECONDS = 3 * HOUR


def scheduled_headways(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Compute headways, service span and expected wait per route, service, direction and stop.

    The expected wait assumes that riders arrive uniformly at random within the span.
    """
    keys = ["route_id", "service_id", "direction_id", "stop_id"]
    previous_departure = F.lag("seconds").over(
        Window.partitionBy(*keys).orderBy("seconds")
    )
    return (
        timed_calls(filter_latest_extract(stop_times), seconds="departure_time")
        .join(
            get_distinct_latest_extract(
                trips, "trip_id", "route_id", "service_id", "direction_id"
            ),
            "trip_id",
        )
        .select(*keys, "seconds")
        .distinct()
        .withColumn("gap", F.col("seconds") - previous_departure)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("departures"),
            F.min("seconds").alias("first_seconds"),
            F.max("seconds").alias("last_seconds"),
            F.avg("gap").alias("mean_headway_seconds"),
            F.max("gap").alias("max_headway_seconds"),
            F.expr("sum(bigint(gap) * gap) / (2 * sum(gap))").alias(
                "expected_wait_seconds"
            ),
        )
    )


def daily_service_levels(
    trips: DataFrame, stop_times: DataFrame, services: DataFrame
) -> DataFrame:
    """Compute trip count, time in service and peak vehicle count per date and route.

    Start and end events are pre-aggregated per service and second before fanning out by date.
    """
    route_trips = get_distinct_latest_extract(
        trips, "trip_id", "route_id", "service_id"
    ).dropna(subset="route_id")
    events_expr = """inline(array(
        struct(start_seconds AS seconds, 1 AS change, 1 AS trips, duration),
        struct(end_seconds AS seconds, -1 AS change, 0 AS trips, 0 AS duration)))"""
    sum_exprs = [F.sum(name).alias(name) for name in ("change", "trips", "duration")]
    keys = ["service_date", "route_id"]
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("seconds")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        compute_trip_spans(route_trips, stop_times)
        .withColumn("duration", F.expr("end_seconds - start_seconds"))
        .filter("duration > 0")
        .selectExpr("route_id", "service_id", events_expr)
        .groupBy("route_id", "service_id", "seconds")
        .agg(*sum_exprs)
        .join(services, "service_id")
        .groupBy(*keys, "seconds")
        .agg(*sum_exprs)
        .withColumn("vehicles", F.sum("change").over(cumulative_window))
        .groupBy(*keys)
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("duration").alias("service_seconds"),
            F.max("vehicles").alias("peak_vehicles"),
            F.max_by("seconds", F.struct("vehicles", -F.col("seconds"))).alias(
                "peak_seconds"
            ),
        )
    )


def block_layovers(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Compute the layover before each trip in a vehicle block and flag negative ones as conflicts.

    Layovers start at the latest end of all preceding trips, as a long trip can overlap several.
    """
    block_trips = get_distinct_latest_extract(
        trips, "trip_id", "block_id", "service_id"
    ).filter(is_non_empty("block_id") & is_non_empty("service_id"))
    return (
        scan(
            compute_trip_spans(block_trips, stop_times),
            keys=["block_id", "service_id"],
            order=["start_seconds", "trip_id"],
            block=F.floor(F.col("start_seconds") / (5 * MINUTE)),
            previous_trip_id=last_non_null_before("trip_id"),
            free_from=max_before("end_seconds"),
        )
        .withColumn("layover_seconds", F.expr("start_seconds - free_from"))
        .withColumn("is_conflict", F.expr("(layover_seconds < 0) IS TRUE"))
        .drop("free_from")
    )


def build_departure_profiles(
    trips: DataFrame,
    stop_times: DataFrame,
    service_id: str = DEFAULT_SERVICES_BY_WEEKDAY[0],
) -> DataFrame:
    """Count one service's ``departures`` per stop, with a ``profile`` of shares per three hours."""
    service_trips = (
        filter_latest_extract(trips)
        .filter(F.col("service_id") == service_id)
        .select("trip_id")
    )
    period = F.floor(F.col("seconds") % DAY / _PROFILE_PERIOD_SECONDS)
    share_exprs = [
        f"count_if(period = {index}) / count(*)"
        for index in range(DAY // _PROFILE_PERIOD_SECONDS)
    ]
    return (
        timed_calls(get_distinct_latest_extract(stop_times), seconds="departure_time")
        .select("trip_id", "stop_id", period.alias("period"))
        .dropna()
        .transform(lookup, service_trips.distinct(), "trip_id", "left_semi")
        .groupBy("stop_id")
        .agg(
            F.count("*").alias("departures"),
            F.array(*map(F.expr, share_exprs)).alias("profile"),
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Cluster stops by ``profile`` with k-means and add a ``cluster_id`` column.

    K-means can converge to a poor local optimum, so the best of ``num_runs`` seeded fits is used.
    """
    profiles, metrics = materialize_measured(profiles, stops=F.count("*"))
    if not metrics["stops"]:
        return profiles.withColumn("cluster_id", F.lit(0))
    features = profiles.withColumn("features", array_to_vector("profile"))
    fit_tasks = [
        partial(
            KMeans(
                predictionCol="cluster_id", k=num_clusters, maxIter=100, seed=seed
            ).fit,
            features,
        )
        for seed in range(num_runs)
    ]
    models = run_concurrently(profiles.sparkSession, fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")
