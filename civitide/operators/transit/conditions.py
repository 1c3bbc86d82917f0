"""Enrich delays with the weather at each stop and route mentions in social media posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitide.defaults import TIMEZONE
from civitide.functions.geo import position
from civitide.functions.times import HOUR, local_date
from civitide.operators.joins import as_of_join
from civitide.operators.sensors.weather import precipitation_type
from civitide.operators.social.trends import extract_route_mentions
from civitide.operators.spatial import nearest_within
from civitide.operators.transit.delays import classify_punctuality
from civitide.operators.transit.feed import get_feed_stop_positions
from civitide.scratch import materialize

# Distance and age limits for matching a weather observation to a stop.
MAX_WEATHER_DISTANCE_METRES = 25_000.0
MAX_WEATHER_AGE_SECONDS = 3 * HOUR


def to_weather_reports(observations: DataFrame) -> DataFrame:
    """Project observations to ``place``, ``dateTime`` and ``weather`` (precipitation type)."""
    place = position("latitude", "longitude").alias("place")
    return observations.select(place, "dateTime", precipitation_type().alias("weather"))


def find_nearest_places(feed_stops: DataFrame, reports: DataFrame) -> DataFrame:
    """Map each ``stop_tag`` to the nearest ``place`` with weather reports, if one is in range."""
    places = reports.selectExpr("place AS position").distinct()
    nearest = nearest_within(
        get_feed_stop_positions(feed_stops),
        places,
        MAX_WEATHER_DISTANCE_METRES,
        ties=["position"],
    )
    return materialize(
        nearest.selectExpr("tag AS stop_tag", "nearest.position AS place")
    )


def with_weather(
    df: DataFrame, stop_places: DataFrame, reports: DataFrame, at: str
) -> DataFrame:
    """Add the ``weather`` for each row's ``stop_tag`` as of the timestamp column ``at``.

    Uses the latest report for the stop's place within the age limit, or ``unknown`` if none exists.
    """
    return (
        df.join(stop_places, "stop_tag", "left")
        .transform(
            as_of_join, reports, ["place"], at, "dateTime", MAX_WEATHER_AGE_SECONDS
        )
        .select(*df.columns, F.coalesce("weather", F.lit("unknown")).alias("weather"))
    )


def aggregate_delay_by_weather(
    delays: DataFrame, feed_stops: DataFrame, observations: DataFrame
) -> DataFrame:
    """Aggregate delay metrics by route and weather condition."""
    reports = materialize(to_weather_reports(observations))
    return (
        with_weather(
            delays, find_nearest_places(feed_stops, reports), reports, at="observed_at"
        )
        .groupBy("route_short_name", "weather")
        .agg(
            F.count("*").alias("arrivals"),
            F.avg("delay_seconds").alias("mean_delay_seconds"),
            F.avg((classify_punctuality() == "delayed").cast("int")).alias(
                "delayed_share"
            ),
        )
    )


def aggregate_mentions_and_delay(
    post_report: DataFrame, delays: DataFrame, zone: str = TIMEZONE
) -> DataFrame:
    """Join mention counts from ``post_report`` with the mean delay, per route and day.

    Retweets are excluded because they only duplicate a mention.
    """
    keys = ["route_short_name", "local_date"]
    mention_counts = (
        post_report.filter("NOT is_retweet")
        .withColumn("route_short_name", F.explode(extract_route_mentions("content")))
        .withColumn("local_date", local_date("timestamp_ms", zone))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("posts"),
            F.count_if("is_notice").alias("notices"),
            F.count_if(~F.col("from_ttc")).alias("rider_posts"),
        )
    )
    delay_stats = (
        delays.withColumnRenamed("service_date", "local_date")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("arrivals"),
            F.avg("delay_seconds").alias("mean_delay_seconds"),
        )
    )
    count_columns = ["posts", "notices", "rider_posts", "arrivals"]
    return mention_counts.join(delay_stats, keys, "full").fillna(0, count_columns)
