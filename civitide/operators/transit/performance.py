"""Schedule adherence metrics computed from the history of observed delays."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitide.defaults import TIMEZONE
from civitide.functions.times import (
    MINUTE,
    local_hour,
    time_bucket_index,
    seconds_between,
)
from civitide.operators.joins import lookup
from civitide.operators.ordered import last_non_null_before, scan
from civitide.operators.ranking import first_per_key
from civitide.operators.transit.delays import ARRIVAL_KEY, classify_punctuality
from civitide.operators.transit.timetable import get_distinct_latest_extract
from civitide.scratch import materialize

# A vehicle is bunched when its observed headway is below this fraction of the scheduled headway.
_BUNCHING_THRESHOLD = 0.25

# Accuracy for percentile_approx: the maximum relative rank error is 1 / accuracy.
_PERCENTILE_ACCURACY = 2000

_BLOCK_SECONDS = 20 * MINUTE
_CONNECTION_BUCKET_SECONDS = 5 * MINUTE


def compute_on_time_performance(delays: DataFrame) -> DataFrame:
    """Compute on-time performance per route and day, with route and network totals."""
    keys = ["route_short_name", "service_date"]
    count_cols = ["arrivals", "early", "on_time", "delayed"]
    level = F.get(
        F.lit(["route_day", "route", "network"]), F.bit_count(F.grouping_id())
    )
    # A rollup duplicates its input once per level, so pre-aggregate the arrivals by day.
    return (
        delays.withColumn("category", classify_punctuality())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("arrivals"),
            F.expr("count_if(category = 'early')").alias("early"),
            F.expr("count_if(category = 'on-time')").alias("on_time"),
            F.expr("count_if(category = 'delayed')").alias("delayed"),
            F.sum("delay_seconds").alias("total_delay"),
        )
        .rollup(*keys)
        .agg(
            level.alias("level"),
            *[F.sum(name).alias(name) for name in [*count_cols, "total_delay"]],
        )
        .selectExpr(
            "level",
            *keys,
            *count_cols,
            "on_time / arrivals AS on_time_share",
            "total_delay / arrivals AS mean_delay_seconds",
        )
    )


def compute_delay_percentiles(delays: DataFrame, zone: str = TIMEZONE) -> DataFrame:
    """Compute approximate p50, p90 and p99 delays per route and hour, and per hour overall.

    The quantile sketches merge across tasks, so neither a hot route nor the network total needs
    a full sort.
    """
    percentiles = (50, 90, 99)
    quantiles = [percent / 100 for percent in percentiles]
    keys = ["route_short_name", "local_hour"]
    return (
        delays.withColumn("local_hour", local_hour("scheduled_at", zone))
        .groupingSets([keys, ["local_hour"]], *keys)
        .agg(
            F.count("*").alias("arrivals"),
            F.percentile_approx("delay_seconds", quantiles, _PERCENTILE_ACCURACY).alias(
                "found"
            ),
        )
        .selectExpr(
            *keys,
            "arrivals",
            *[
                f"found[{index}] AS p{percent}_seconds"
                for index, percent in enumerate(percentiles)
            ],
        )
    )


def vehicle_bunching(delays: DataFrame) -> DataFrame:
    """Compute each arrival's observed and scheduled headway at its stop and flag bunching."""
    keys = ["service_date", "route_short_name", "dir_tag", "stop_tag"]
    return (
        _with_headways(delays, keys, "observed_at", "trip_id")
        .selectExpr(
            *ARRIVAL_KEY,
            "route_short_name",
            "dir_tag",
            "earlier.trip_id AS previous_trip_id",
            "observed_gap AS observed_gap_seconds",
            "scheduled_gap AS scheduled_gap_seconds",
        )
        .withColumn(
            "is_bunched",
            F.col("observed_gap_seconds")
            < F.abs("scheduled_gap_seconds") * _BUNCHING_THRESHOLD,
        )
    )


def compute_excess_wait(
    arrivals: DataFrame, offsets: DataFrame, trips: DataFrame, services: DataFrame
) -> DataFrame:
    """Compute excess wait time (observed minus scheduled mean wait) per route and day.

    ``arrivals`` holds final predictions. A rider arriving at random is more likely to hit a long
    headway, so the mean wait is ``sum(headway^2) / (2 * sum(headway))``. Scheduled headways use
    scheduled order and observed headways use observed order, over the same vehicles. The wait is
    unknown where the feed missed a scheduled trip, so a new headway series starts after it.

    Each window partition holds one route, direction, stop and day, so its size is independent of
    network size and history length.
    """
    partition_keys = ["service_date", "route_id", "direction_id", "stop_code"]
    latest_trips = get_distinct_latest_extract(
        trips, "trip_id", "route_id", "direction_id", "service_id"
    )
    schedule = materialize(
        offsets.withColumnRenamed("offset_seconds", "scheduled").join(
            latest_trips, "trip_id"
        )
    )
    observed_arrivals = materialize(
        arrivals.groupBy("service_date", "trip_id", "stop_code").agg(
            F.min(F.unix_seconds("predicted_at")).alias("observed"),
            F.min("route_short_name").alias("route_short_name"),
        )
    )
    active_services = materialize(
        services.join(
            observed_arrivals.select("service_date").distinct(), "service_date"
        )
        .selectExpr("service_date", "service_id", "1 AS due")
        .distinct()
    )
    # Each expected arrival adds 1 to the missed count; its observation sorts next and subtracts 1.
    arrival_keys = [*partition_keys, "scheduled", "trip_id"]
    expected_arrivals = lookup(schedule, active_services, "service_id").selectExpr(
        *arrival_keys, "due AS missed"
    )
    missed_adjustment = "int(observed IS NULL) - coalesce(due, 0) AS missed"
    matched_arrivals = (
        observed_arrivals.join(schedule.hint("merge"), ["trip_id", "stop_code"])
        .transform(lookup, active_services, ["service_date", "service_id"], "left")
        .selectExpr(*arrival_keys, "observed", "route_short_name", missed_adjustment)
    )
    stop_window = Window.partitionBy(*partition_keys).orderBy(
        "scheduled", "trip_id", "observed"
    )
    series_id = F.sum("missed").over(
        stop_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    series_window = Window.partitionBy(*partition_keys, "series", "route_short_name")
    headway_cols = {
        f"{time_col}_gap": F.col(time_col)
        - F.lag(time_col).over(series_window.orderBy(time_col))
        for time_col in ("scheduled", "observed")
    }

    def compute_mean_wait(time_col: str) -> Column:
        gap_col = f"{time_col}_gap"
        return F.expr(
            f"try_divide(sum(pow({gap_col}, 2)), 2 * sum({gap_col})) AS {time_col}_wait_seconds"
        )

    return (
        matched_arrivals.unionByName(expected_arrivals, allowMissingColumns=True)
        .withColumn("series", series_id)
        .filter("observed IS NOT NULL")
        .withColumns(headway_cols)
        .groupBy("route_short_name", "service_date")
        .agg(
            F.count("observed_gap").alias("gaps"),
            compute_mean_wait("scheduled"),
            compute_mean_wait("observed"),
        )
        .filter("gaps > 0")
        .withColumn(
            "excess_wait_seconds",
            F.expr("observed_wait_seconds - scheduled_wait_seconds"),
        )
    )


def missed_connections(
    delays: DataFrame,
    min_transfer_seconds: int = MINUTE,
    max_wait_seconds: int = 20 * MINUTE,
) -> DataFrame:
    """Count scheduled and missed connections per stop and route pair.

    An arrival connects to the first vehicle of each other route scheduled between
    ``min_transfer_seconds`` and ``max_wait_seconds`` after it. The connection is missed if the
    observed gap is below ``min_transfer_seconds``. To limit skew at busy stops, the join key
    includes a time bucket, and a connecting vehicle matches only while it is its route's next.
    """
    arrivals = materialize(
        delays.select(
            "stop_tag",
            "route_short_name",
            "trip_id",
            F.unix_seconds("scheduled_at").alias("planned"),
            F.unix_seconds("observed_at").alias("actual"),
        )
    )
    latest, earliest = (
        F.col("planned") - wait for wait in (min_transfer_seconds, max_wait_seconds)
    )
    buckets = F.sequence(
        *[F.floor(bound / _CONNECTION_BUCKET_SECONDS) for bound in (earliest, latest)]
    )
    bucket_window = Window.partitionBy(
        "stop_tag", "route_short_name", "bucket"
    ).orderBy("planned")
    outgoing = (
        first_per_key(
            arrivals, ["stop_tag", "route_short_name", "planned"], ["trip_id"]
        )
        .withColumn("bucket", F.explode(buckets))
        .select(
            "stop_tag",
            "bucket",
            F.col("route_short_name").alias("to_route"),
            F.struct("planned", "actual").alias("onward"),
            F.greatest(earliest, F.lag(latest).over(bucket_window) + 1).alias(
                "serves_from"
            ),
            latest.alias("serves_until"),
        )
    )
    incoming = arrivals.withColumn(
        "bucket", F.floor(F.col("planned") / _CONNECTION_BUCKET_SECONDS)
    )
    observed_gap = F.expr("onward.actual - actual")
    return (
        lookup(incoming, outgoing, ["stop_tag", "bucket"])
        .filter(
            "route_short_name <> to_route AND planned BETWEEN serves_from AND serves_until"
        )
        .groupBy("stop_tag", F.col("route_short_name").alias("from_route"), "to_route")
        .agg(
            F.count("*").alias("connections"),
            F.count_if(observed_gap < min_transfer_seconds).alias("missed"),
            F.expr("avg(onward.planned - planned)").alias("mean_planned_gap_seconds"),
            F.avg(observed_gap).alias("mean_observed_gap_seconds"),
        )
    )


def segment_running_times(delays: DataFrame) -> DataFrame:
    """Compute scheduled and observed running times between a trip's consecutive observed stops.

    Percentiles are exact. They come from a histogram with one-second bins, so a segment's window
    partition is bounded by the range of running times rather than the number of traversals.
    """
    keys = ["route_short_name", "from_stop_tag", "to_stop_tag"]
    segment_window = Window.partitionBy(*keys)
    cumulative_window = segment_window.orderBy("observed_gap").rowsBetween(
        Window.unboundedPreceding, 0
    )

    def compute_percentile(percent: int) -> Column:
        return F.expr(
            f"min(observed_gap) FILTER (WHERE so_far * 100 >= overall * {percent})"
        )

    return (
        _with_headways(delays, ["service_date", "trip_id"], "scheduled_at", "stop_tag")
        .withColumns(
            {
                "from_stop_tag": F.col("earlier.stop_tag"),
                "to_stop_tag": F.col("stop_tag"),
            }
        )
        .groupBy(*keys, "observed_gap")
        .agg(F.count("*").alias("times"), F.sum("scheduled_gap").alias("scheduled"))
        .withColumns(
            {
                "so_far": F.sum("times").over(cumulative_window),
                "overall": F.sum("times").over(segment_window),
            }
        )
        .groupBy(*keys)
        .agg(
            F.sum("times").alias("traversals"),
            F.expr("sum(scheduled) / sum(times)").alias("mean_scheduled_seconds"),
            F.expr("sum(observed_gap * times) / sum(times)").alias(
                "mean_observed_seconds"
            ),
            compute_percentile(50).alias("median_observed_seconds"),
            compute_percentile(90).alias("p90_observed_seconds"),
        )
    )


def compute_feed_trip_coverage(
    delays: DataFrame, trips: DataFrame, services: DataFrame
) -> DataFrame:
    """Compute the fraction of scheduled trips the feed reported, per route and day with data."""
    tracked_trips = materialize(delays.select("service_date", "trip_id").distinct())
    active_services = services.join(
        tracked_trips.select("service_date").distinct(), "service_date", "left_semi"
    )
    route_trips = get_distinct_latest_extract(
        trips, "trip_id", "route_id", "service_id"
    ).dropna(subset="route_id")
    keys = ["service_date", "route_id"]
    # Pre-aggregate both sides per service so that the join does not fan out every trip by date.
    scheduled_counts = route_trips.groupBy("route_id", "service_id").agg(
        F.count("*").alias("planned")
    )
    tracked_counts = (
        tracked_trips.join(route_trips, "trip_id").groupBy(*keys, "service_id").count()
    )
    return (
        scheduled_counts.join(active_services, "service_id")
        .join(tracked_counts, [*keys, "service_id"], "left")
        .groupBy(*keys)
        .agg(
            F.sum("planned").alias("scheduled_trips"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("tracked_trips"),
        )
        .withColumn("coverage", F.expr("tracked_trips / scheduled_trips"))
    )


def _with_headways(
    delays: DataFrame, keys: list[str], order_col: str, tiebreaker: str
) -> DataFrame:
    """Add the previous arrival (``earlier``) and the observed and scheduled gaps to it in seconds.

    The first arrival in each group is dropped.
    """
    time_cols = ["scheduled_at", "observed_at"]
    arrivals = materialize(
        delays.select(*ARRIVAL_KEY, "route_short_name", "dir_tag", *time_cols)
    )
    return (
        scan(
            arrivals,
            keys,
            order=[order_col, tiebreaker],
            block=time_bucket_index(order_col, _BLOCK_SECONDS),
            earlier=last_non_null_before(F.struct(tiebreaker, *time_cols)),
        )
        .filter("earlier IS NOT NULL")
        .withColumn(
            "observed_gap", seconds_between("earlier.observed_at", "observed_at")
        )
        .withColumn(
            "scheduled_gap", seconds_between("earlier.scheduled_at", "scheduled_at")
        )
    )
