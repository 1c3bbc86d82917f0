"""Flatten weather messages into observations and aggregate them by day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitide.functions.strict_json import is_complete, parse_document, extract_value
from civitide.functions.times import (
    epoch_seconds_to_date,
    seconds_between,
    try_epoch_to_timestamp,
)
from civitide.operators.conform import (
    ConformResult,
    Feed,
    PersistFn,
    ValidationRule,
    rejection_condition,
    validate_rows,
    unheld,
)
from civitide.operators.fence import with_fenced
from civitide.schemas import DELIVERY, WEATHER

# Maps each flattened column to its path in the nested message.
FLAT_FIELDS = {
    "longitude": "coord.lon",
    "latitude": "coord.lat",
    "temperature": "main.temp",
    "temperatureMin": "main.temp_min",
    "temperatureMax": "main.temp_max",
    "feelsLike": "main.feels_like",
    "pressure": "main.pressure",
    "humidity": "main.humidity",
    "visibility": "visibility",
    "windSpeed": "wind.speed",
    "windDirectionDegrees": "wind.deg",
    "windGust": "wind.gust",
    "cloudiness": "clouds.all",
    "rainLast1Hour": "rain.oneHour",
    "rainLast3Hours": "rain.threeHours",
    "snowLast1Hour": "snow.oneHour",
    "snowLast3Hours": "snow.threeHours",
    "dateTime": "dt",
    "sunriseTime": "sys.sunrise",
    "sunsetTime": "sys.sunset",
    "timezone": "timezone",
    "countryCode": "sys.country",
    "city": "name",
}
_EPOCH_SECONDS_FIELDS = ("dateTime", "sunriseTime", "sunsetTime")
_OPTIONAL_FIELDS = (
    "windGust",
    "rainLast1Hour",
    "rainLast3Hours",
    "snowLast1Hour",
    "snowLast3Hours",
)

_RULES = [ValidationRule("payload", "unreadable", "NOT _complete")] + [
    ValidationRule(path, "missing_or_mistyped", f"_complete AND `{name}` IS NULL")
    for name, path in FLAT_FIELDS.items()
    if name not in _OPTIONAL_FIELDS
]


def conform_weather(messages: DataFrame, hold: PersistFn = unheld) -> ConformResult:
    """Flatten and validate ``weather`` sensor messages, without converting any units."""
    flat_columns = {
        name: extract_value("_parsed", WEATHER, path)
        for name, path in FLAT_FIELDS.items()
    }
    flat_columns |= {
        name: try_epoch_to_timestamp(flat_columns[name])
        for name in _EPOCH_SECONDS_FIELDS
    }
    parsed = (
        messages.filter("topic = 'weather'")
        .withColumn("_parsed", parse_document("payload", WEATHER))
        .transform(
            with_fenced, {"_complete": is_complete(F.col("_parsed")), **flat_columns}
        )
        .withColumn(
            "payload", F.expr(f"IF({rejection_condition(_RULES)}, payload, NULL)")
        )
        .drop("_parsed")
    )
    valid, rejected = validate_rows(hold(parsed), _RULES)
    return ConformResult(
        valid.select(*DELIVERY.names, *FLAT_FIELDS),
        rejected.select(*messages.columns, "problems"),
    )


# A correction has the same location and timestamp as the observation it replaces.
OBSERVATIONS = Feed(
    "weather",
    conform_weather,
    keys=("latitude", "longitude", "dateTime"),
    version=("seq_no",),
    hidden=("received_at",),
    parses=True,
)


def has_precipitation(kind: str) -> Column:
    """Return whether the amount of ``kind`` (``rain`` or ``snow``) is positive. Never null."""
    return F.expr(f"({kind}Last1Hour > 0 OR {kind}Last3Hours > 0) IS TRUE")


def precipitation_type() -> Column:
    """Classify an observation as ``snow``, ``rain`` or ``dry``, in that order of precedence."""
    return (
        F.when(has_precipitation("snow"), "snow")
        .when(has_precipitation("rain"), "rain")
        .otherwise("dry")
    )


def summarize_daily_weather(observations: DataFrame) -> DataFrame:
    """Aggregate temperature, wind, precipitation and max reporting gap by location and local date.

    ``observations`` has at most one row per location and second, which bounds the size of each
    daily window partition.
    """
    keys = ["latitude", "longitude", "local_date"]
    local_seconds = F.try_add(F.unix_seconds("dateTime"), "timezone")
    previous_timestamp = F.lag("dateTime").over(
        Window.partitionBy(*keys).orderBy("dateTime")
    )
    mean = F.avg("temperature")
    return (
        observations.withColumn("local_date", epoch_seconds_to_date(local_seconds))
        .withColumn("gap", seconds_between(previous_timestamp, "dateTime"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("observations"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            # Snap to zero: floating-point cancellation error depends on the summation order.
            F.when(F.abs(mean) <= 1e-9, 0.0).otherwise(mean).alias("mean_temperature"),
            F.max(F.greatest("windSpeed", "windGust")).alias("max_wind"),
            F.count_if(has_precipitation("rain")).alias("rain_observations"),
            F.count_if(has_precipitation("snow")).alias("snow_observations"),
            F.max("gap").alias("longest_gap_seconds"),
        )
    )
