"""Heart-rate samples and zones."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from civitide.defaults import NUM_BATCHES, TIMEZONE
from civitide.operators.sensors import heart_rate
from civitide.plans import inputs
from civitide.sources.tables import read_table


def heartbeat_samples(
    spark: SparkSession, data_dir: str, zone: str = TIMEZONE, store: str | None = None
) -> DataFrame:
    """Return one flat record per heart-rate sample and write invalid records to ``quarantine``."""
    conform = partial(heart_rate.conform_heartbeats, zone=zone)
    return inputs.decode_sensors(spark, data_dir, conform, store).drop("received_at")


def heart_rate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user, day and heart-rate zone, with minutes, calories and resting rate."""
    return heart_rate.extract_daily_zones(
        read_table(spark, data_dir, "sensor_messages")
    )


def heart_rate_zone_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile device-reported minutes in each zone with the time derived from samples."""
    samples_df = inputs.current(spark, data_dir, heart_rate.HEARTBEATS)
    return heart_rate.reconcile_zone_minutes(
        heart_rate_zones(spark, data_dir), samples_df
    )


def heart_rate_episodes(
    spark: SparkSession, data_dir: str, min_rate: int = 120
) -> DataFrame:
    """Find episodes of sustained high heart rate for each user."""
    samples_df = inputs.current(spark, data_dir, heart_rate.HEARTBEATS)
    return heart_rate.find_high_rate_episodes(samples_df, min_rate)


def stream_heartbeat_series(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Merge overlapping responses from the stream into one stored time series per user."""
    return inputs.stream_into_table(
        spark, data_dir, heart_rate.HEARTBEATS, store, batches
    )
