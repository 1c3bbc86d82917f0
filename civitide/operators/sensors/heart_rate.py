"""Parse daily per-user heart-rate responses into samples, zones and high-rate episodes."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitide.defaults import TIMEZONE
from civitide.functions.strict_json import (
    extract_document,
    is_well_typed,
    parse_document,
)
from civitide.functions.times import (
    HOUR,
    MINUTE,
    clock_seconds,
    parse_iso_date,
    timestamp_from_local_time,
    time_bucket_index,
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
from civitide.operators.ordered import last_non_null_before, scan
from civitide.operators.ranking import latest_per_key
from civitide.schemas import DELIVERY, HEART_RATE, HEARTBEAT
from civitide.scratch import materialize

# Response-level fallbacks for fields that are missing from a sample.
_ENVELOPE_FIELDS = {
    "date": "get(response.activitiesHeart, 0).dateTime",
    "interval": "response.activitiesHeartIntraday.datasetInterval",
    "granularity": "response.activitiesHeartIntraday.datasetType",
    "userID": "response.userID",
    "requestTimestamp": "response.requestTimestamp",
}
_REQUIRED_FIELDS = ("time", "value", "eventTimestamp", "requestTimestamp")


def conform_heartbeats(
    messages: DataFrame,
    zone: str = TIMEZONE,
    require_user: bool = False,
    hold: PersistFn = unheld,
) -> ConformResult:
    """Explode ``heart_rate`` sensor messages into one row per sample and validate the rows.

    A rejected sample keeps its ``sample_pos`` and has its own JSON as ``payload``. A message that
    is unparseable or has no samples is rejected as a whole, with a null ``sample_pos``.
    """
    envelope = F.struct(
        *[F.expr(source).alias(name) for name, source in _ENVELOPE_FIELDS.items()]
    )
    exploded_samples = F.posexplode_outer("dataset").alias("sample_pos", "sample")
    fields = {name: F.col("sample")[name] for name in HEARTBEAT.names}
    fields |= {
        name: F.coalesce(fields[name], F.col("envelope")[name])
        for name in _ENVELOPE_FIELDS
    }
    time_of_day = F.when(
        F.expr("length(time) = 8 AND time < '24'"), clock_seconds("time")
    )
    timestamp_columns = {
        "requestTimestamp": try_epoch_to_timestamp(
            F.col("requestTimestamp"), per_second=1000
        ),
        "eventTimestamp": F.coalesce(
            try_epoch_to_timestamp(F.col("eventTimestamp"), per_second=1000),
            timestamp_from_local_time(parse_iso_date("date"), time_of_day, zone),
        ),
    }
    samples = (
        _parse_responses(messages)
        .select(
            *messages.columns,
            F.isnotnull("response").alias("is_readable"),
            envelope.alias("envelope"),
            "response.activitiesHeartIntraday.dataset",
        )
        .select("*", exploded_samples)
        .withColumns(fields)
        .transform(with_fenced, timestamp_columns)
    )

    required_fields = (
        (*_REQUIRED_FIELDS, "userID") if require_user else _REQUIRED_FIELDS
    )
    rules = [
        ValidationRule("payload", "unreadable", "NOT is_readable"),
        ValidationRule("dataset", "empty", "is_readable AND sample_pos IS NULL"),
        *[
            ValidationRule(
                name, "missing", f"sample_pos IS NOT NULL AND `{name}` IS NULL"
            )
            for name in required_fields
        ],
    ]
    rejected_payload_sql = f"IF({rejection_condition(rules)}, IF(sample_pos IS NULL, payload, to_json(sample)), NULL)"
    samples = samples.withColumn("payload", F.expr(rejected_payload_sql)).drop(
        "envelope", "dataset", "sample"
    )
    valid, rejected = validate_rows(hold(samples), rules)
    return ConformResult(
        valid.select(*DELIVERY.names, "sample_pos", *HEARTBEAT.names),
        rejected.select(*messages.columns, "sample_pos", "problems"),
    )


# The same day can be fetched more than once, so deduplication keeps the latest request.
HEARTBEATS = Feed(
    "heartbeats",
    partial(conform_heartbeats, require_user=True),
    keys=("userID", "eventTimestamp"),
    version=("requestTimestamp", "seq_no", "sample_pos"),
    hidden=("received_at",),
    rejected_keys=("seq_no", "sample_pos"),
    parses=True,
)


def extract_daily_zones(messages: DataFrame) -> DataFrame:
    """Return one row per user, day and heart-rate zone, from the day's last requested summary."""
    summaries = (
        _parse_responses(messages)
        .selectExpr(
            "seq_no",
            "response.userID AS user_id",
            "response.requestTimestamp",
            "response.activitiesHeart",
        )
        .select("*", F.posexplode("activitiesHeart").alias("day_pos", "day"))
        .withColumn("activity_date", parse_iso_date("day.dateTime"))
        .dropna(subset=["user_id", "activity_date"])
    )
    keys = ["user_id", "activity_date"]
    return (
        latest_per_key(
            summaries, keys, ["requestTimestamp", "seq_no", -F.col("day_pos")]
        )
        .select("*", F.posexplode("day.value.heartRateZones").alias("zone_pos", "band"))
        .selectExpr(
            *keys,
            "zone_pos",
            "band.name AS zone_name",
            "band.min AS min_rate",
            "band.max AS max_rate",
            "band.minutes",
            "band.caloriesOut AS calories_out",
            "day.value.restingHeartRate AS resting_heart_rate",
        )
    )


def reconcile_zone_minutes(zones: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """Compare the device-reported minutes in each zone with the time derived from the samples."""
    interval_seconds_sql = (
        "`interval` * CASE granularity WHEN 'minute' THEN 60 WHEN 'second' THEN 1 END"
    )
    histogram = heartbeats.groupBy("userID", "date", "value").agg(
        F.count("*").alias("times"),
        F.sum(F.expr(interval_seconds_sql)).alias("seconds"),
    )
    join_condition = F.expr("""userID = user_id AND `date` = string(activity_date)
        AND min_rate <= value AND value < max_rate""")
    return (
        zones.withColumnRenamed("minutes", "reported_minutes")
        .join(histogram, join_condition, "left")
        .groupBy(
            "user_id", "activity_date", "zone_pos", "zone_name", "reported_minutes"
        )
        .agg(
            F.expr("coalesce(sum(times), 0)").alias("samples"),
            F.expr("coalesce(sum(seconds), 0)").alias("sampled_seconds"),
            F.expr("sum(double(value) * times) / sum(times)").alias("mean_rate"),
        )
    )


def find_high_rate_episodes(
    heartbeats: DataFrame,
    min_rate: int = 120,
    max_gap_seconds: int = 5 * MINUTE,
    min_seconds: int = 10 * MINUTE,
) -> DataFrame:
    """Sessionize samples into high heart-rate episodes lasting at least ``min_seconds``.

    A sample below ``min_rate`` or a gap longer than ``max_gap_seconds`` ends an episode.
    """
    scan_options = {
        "keys": ["user_id"],
        "order": ["sampled_at"],
        "block": time_bucket_index("sampled_at", HOUR),
    }
    samples = materialize(
        heartbeats.selectExpr(
            "userID AS user_id", "eventTimestamp AS sampled_at", "value"
        )
    )
    gap_millis = F.unix_millis("sampled_at") - F.unix_millis("earlier.sampled_at")
    continues_episode = (F.col("earlier.value") >= min_rate) & (
        gap_millis <= max_gap_seconds * 1000
    )
    high_rate_samples = materialize(
        scan(
            samples,
            **scan_options,
            earlier=last_non_null_before(F.struct("sampled_at", "value")),
        )
        .filter(F.col("value") >= min_rate)
        .withColumn(
            "start", F.when(~continues_episode.eqNullSafe(True), F.col("sampled_at"))
        )
        .drop("earlier")
    )
    return (
        scan(
            high_rate_samples,
            **scan_options,
            earlier_start=last_non_null_before("start"),
        )
        .groupBy("user_id", F.coalesce("start", "earlier_start").alias("started_at"))
        .agg(
            F.max("sampled_at").alias("ended_at"),
            F.count("*").alias("samples"),
            F.max("value").alias("peak_rate"),
            F.avg("value").alias("mean_rate"),
        )
        .filter(
            F.unix_millis("ended_at") - F.unix_millis("started_at")
            >= min_seconds * 1000
        )
    )


def _parse_responses(messages: DataFrame) -> DataFrame:
    """Parse ``heart_rate`` messages into a ``response`` column, null if incomplete or mistyped."""
    parsed = F.col("_parsed")
    response = F.when(
        is_well_typed(parsed, HEART_RATE), extract_document(parsed, HEART_RATE)
    )
    return (
        messages.filter("topic = 'heart_rate'")
        .withColumn("_parsed", parse_document("payload", HEART_RATE))
        .withColumn("response", response)
        .drop("_parsed")
    )
