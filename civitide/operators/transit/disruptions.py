"""Detect anomalies in hourly delays and rider post counts for each route."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitide.defaults import TIMEZONE
from civitide.functions.times import (
    DAY,
    HOUR,
    local_date,
    local_hour,
    timestamp_from_local_time,
    time_bucket_index,
    time_bucket_start,
)
from civitide.operators.conform import PersistFn, unheld
from civitide.operators.fence import fence
from civitide.operators.joins import lookup
from civitide.operators.social.reports import content, is_official
from civitide.operators.social.trends import extract_route_mentions
from civitide.operators.transit.delays import ARRIVAL_KEY
from civitide.operators.transit.forecasts import SETTLED_MINUTES

ROUTE_HOUR_KEY = ["window_start", "route_short_name"]
ARRIVAL_VERSION_COLUMNS = ["published_at", "message_id", "seq_no"]
POST_VERSION_COLUMNS = ["timestamp_ms", "seq_no"]

# Shrinkage strength: an effect estimated from this many route-hours is weighted by 0.5.
_SHRINKAGE_PRIOR_COUNT = 5

# Lower bound, in seconds, on the standard deviation used for delay z-scores.
_MIN_STDDEV = 30.0


class AlertRules(NamedTuple):
    """Anomaly detection thresholds. Scores are in standard deviations above the baseline."""

    history_days: int = 28
    # Minimum arrivals for an hour's mean delay to be used.
    least_arrivals: int = 3
    # Minimum prior route-hours with a usable mean, network-wide, before scoring starts.
    least_history: int = 20
    # Thresholds for alerting on a single signal. A suspended route has posts but no arrivals.
    delay_alone: float = 3.0
    posts_alone: float = 4.0
    # Thresholds for a combined alert; both must be met.
    delay_with_posts: float = 1.0
    posts_with_delay: float = 2.0


def to_arrival_versions(matched: DataFrame, zone: str = TIMEZONE) -> DataFrame:
    """Convert predictions to versioned arrival records, attributed to their scheduled hour."""
    return matched.select(
        _local_day("scheduled_at", zone),
        *ARRIVAL_KEY,
        *ARRIVAL_VERSION_COLUMNS,
        "route_short_name",
        "scheduled_at",
        "delay_seconds",
        (F.col("arriving_in_minutes") <= SETTLED_MINUTES).alias("is_settled"),
    )


def to_post_versions(posts: DataFrame, zone: str = TIMEZONE) -> DataFrame:
    """Convert posts to versioned records with their creation day and rider-mentioned ``routes``.

    Edits keep the original creation time. If it cannot be parsed, the version's timestamp is used.
    """
    created_at = F.try_to_timestamp(
        F.expr("substr(created_at, 5)"), F.lit("MMM dd HH:mm:ss xx yyyy")
    )
    is_parseable = F.col("created_at").rlike(
        r"\A\w{3} \w{3} \d\d [\d:]{8} [+-]\d{4} \d{4}\z"
    )
    is_rider_post = ~is_official() & F.isnull("retweet_of_id")
    posts = posts.withColumn(
        "posted_at", F.coalesce(F.when(is_parseable, created_at), "timestamp_ms")
    )
    routes = F.when(is_rider_post, extract_route_mentions(content())).alias("routes")
    return posts.select(
        _local_day("posted_at", zone), "id", *POST_VERSION_COLUMNS, "posted_at", routes
    )


def aggregate_hourly_signals(
    arrivals: DataFrame,
    posts: DataFrame,
    zone: str = TIMEZONE,
    persist: PersistFn = unheld,
) -> DataFrame:
    """Aggregate arrivals, mean delay, rider posts and weather per hour of a route's active days.

    ``arrivals`` has the latest version of each settled arrival with its ``weather``, and ``posts``
    the latest version of each post. Hourly weather is the mode across the route's arrivals, falling
    back to the network-wide mode. Route-hours with arrivals or posts are read three times, so they
    are passed to ``persist`` first.
    """
    route_day_key = ["day", "route_short_name"]
    arrival_events = arrivals.select(
        *route_day_key,
        time_bucket_start("scheduled_at", HOUR).alias("window_start"),
        "delay_seconds",
        F.nullif("weather", F.lit("unknown")).alias("weather"),
    )
    mentions = posts.withColumn("route_short_name", F.explode("routes")).select(
        *route_day_key, time_bucket_start("posted_at", HOUR).alias("window_start"), "id"
    )
    active_hours = persist(
        arrival_events.unionByName(mentions, allowMissingColumns=True)
        .groupBy("day", *ROUTE_HOUR_KEY)
        .agg(
            F.count("delay_seconds").alias("arrivals"),
            F.avg("delay_seconds").alias("mean_delay_seconds"),
            F.count("id").alias("rider_posts"),
            F.mode("weather", deterministic=True).alias("weather"),
        )
    )
    network_weather = active_hours.groupBy("window_start").agg(
        F.mode("weather", True).alias("everywhere")
    )
    day_bounds = [
        timestamp_from_local_time(F.date_from_unix_date("day"), seconds, zone)
        for seconds in (0, DAY - 1)
    ]
    hours = F.sequence(*[time_bucket_index(bound, HOUR) for bound in day_bounds])
    window_starts = F.explode(
        F.transform(hours, lambda hour: F.timestamp_seconds(hour * HOUR))
    )
    return (
        active_hours.select(*route_day_key)
        .distinct()
        .withColumn("window_start", window_starts)
        .join(active_hours, ["day", *ROUTE_HOUR_KEY], "left")
        .transform(lookup, network_weather, "window_start", "left")
        .withColumn("weather", F.coalesce("weather", "everywhere", F.lit("unknown")))
        .fillna(0, ["arrivals", "rider_posts"])
        .drop("everywhere")
    )


def _local_day(time_column: str, zone: str) -> Column:
    return F.unix_date(local_date(time_column, zone)).alias("day")


def score_signals(
    signals: DataFrame,
    rules: AlertRules = AlertRules(),
    zone: str = TIMEZONE,
    persist: PersistFn = unheld,
) -> DataFrame:
    """Add baselines and z-scores to the output of :func:`aggregate_hourly_signals`.

    The baseline is the network mean plus additive effects for hour of day, weather and route. All
    are estimated from prior days only, so a disruption cannot leak into its own baseline. Delay
    scores use the network's standard deviation. Post scores use the route's, with a Poisson
    standard deviation as the lower bound.

    The daily factor aggregates are read once per factor, so they are passed to ``persist`` first.
    """
    levels = {
        "network": F.lit(""),
        "hour": local_hour("window_start", zone).cast("string"),
        "weather": F.col("weather"),
        "route": F.col("route_short_name"),
    }
    factors = [
        F.struct(F.lit(factor).alias("factor"), level.alias("level"))
        for factor, level in levels.items()
    ]
    metrics = {
        "delay": f"IF(arrivals >= {rules.least_arrivals}, mean_delay_seconds, NULL)",
        "posts": "rider_posts",
    }
    moments = {
        f"{name}_{moment}": f"pow({value}, {power})"
        for name, value in metrics.items()
        for power, moment in enumerate(("hours", "sum", "squares"))
    }
    keys = ["factor", "level", "day"]
    lookback_window = Window.partitionBy("factor", "level").orderBy("day")
    lookback_window = lookback_window.rangeBetween(-rules.history_days, -1)
    history = persist(
        signals.select("*", F.inline(F.array(*factors)))
        .groupBy(*keys)
        .agg(*[F.sum(F.expr(value)).alias(name) for name, value in moments.items()])
        .withColumns({name: F.sum(name).over(lookback_window) for name in moments})
    )
    # Outer joins prevent Spark from broadcasting the hourly signals, which have many rows but are
    # small on disk. The optimizer fence below stops the final filter from making one an inner join.
    enriched = signals
    for factor, level in levels.items():
        factor_stats = history.filter(F.col("factor") == factor)
        factor_stats = factor_stats.select(
            "level", "day", F.struct(*moments).alias(f"of_{factor}")
        )
        enriched = lookup(
            enriched.withColumn("level", level), factor_stats, ["level", "day"], "left"
        )

    def compute_baseline(metric: str) -> Column:
        """Return the network mean plus each factor's effect, shrunk toward zero."""
        mean = F.expr(f"of_network.{metric}_sum / of_network.{metric}_hours")

        def compute_effect(factor: str) -> Column:
            total = F.col(f"of_{factor}.{metric}_sum")
            hours = F.col(f"of_{factor}.{metric}_hours")
            return F.coalesce(
                (total - mean * hours) / (hours + _SHRINKAGE_PRIOR_COUNT), F.lit(0.0)
            )

        return sum(map(compute_effect, levels), mean)

    def compute_stddev(metric: str, factor: str) -> Column:
        prefix = f"of_{factor}.{metric}"
        return F.expr(
            f"sqrt(abs({prefix}_squares / {prefix}_hours - pow({prefix}_sum / {prefix}_hours, 2)))"
        )

    scores = {
        "delay_score": f"({metrics['delay']} - usual_delay_seconds) / delay_spread",
        "post_score": "(rider_posts - usual_posts) / greatest(post_spread, sqrt(usual_posts + .5))",
    }
    return (
        fence(enriched, "of_network")
        .filter(F.col("of_network.delay_hours") >= rules.least_history)
        .select(
            *signals.columns,
            compute_baseline("delay").alias("usual_delay_seconds"),
            F.greatest(compute_baseline("posts"), F.lit(0.0)).alias("usual_posts"),
            F.greatest(compute_stddev("delay", "network"), F.lit(_MIN_STDDEV)).alias(
                "delay_spread"
            ),
            compute_stddev("posts", "route").alias("post_spread"),
        )
        .withColumns({name: F.expr(score) for name, score in scores.items()})
        .drop("delay_spread", "post_spread")
    )


def raise_alerts(scored: DataFrame, rules: AlertRules = AlertRules()) -> DataFrame:
    """Return anomalous hours with ``evidence``: ``delays_and_posts``, ``delays`` or ``posts``."""
    delay_score = F.col("delay_score")
    post_score = F.col("post_score")
    both_elevated = (delay_score >= rules.delay_with_posts) & (
        post_score >= rules.posts_with_delay
    )
    evidence = (
        F.when(both_elevated, "delays_and_posts")
        .when(delay_score >= rules.delay_alone, "delays")
        .when(post_score >= rules.posts_alone, "posts")
    )
    return scored.select(
        "day",
        "route_short_name",
        "window_start",
        evidence.alias("evidence"),
        "weather",
        "arrivals",
        "mean_delay_seconds",
        "usual_delay_seconds",
        "delay_score",
        "rider_posts",
        "usual_posts",
        "post_score",
    ).filter("evidence IS NOT NULL")
