"""Weather observations."""

from pyspark.sql import DataFrame, SparkSession

from civitide.defaults import NUM_BATCHES
from civitide.operators.sensors import weather
from civitide.plans import inputs


def weather_flatten(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Flatten nested weather messages and write invalid records to ``quarantine``."""
    flattened_df = inputs.decode_sensors(
        spark, data_dir, weather.conform_weather, store
    )
    return flattened_df.drop("received_at")


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily temperature, wind, precipitation and longest reporting gap by location."""
    return weather.summarize_daily_weather(
        inputs.current(spark, data_dir, weather.OBSERVATIONS)
    )


def stream_weather_observations(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Upsert streamed observations and their corrections, keyed by location and time."""
    return inputs.stream_into_table(
        spark, data_dir, weather.OBSERVATIONS, store, batches
    )
