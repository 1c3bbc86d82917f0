"""The real-time feed: arrival predictions and the mapping from stop tags to stop codes."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitide.functions.geo import position
from civitide.functions.text import plain_decimal
from civitide.functions.times import HOUR, to_epoch_micros, try_epoch_to_timestamp
from civitide.operators.conform import (
    ConformResult,
    Feed,
    ValidationRule,
    validate_rows,
    required,
)
from civitide.operators.joins import lookup
from civitide.schemas import PREDICTION
from civitide.scratch import materialize

_EPOCH_FIELDS = ("arriving_on_epoch_time", "published_epoch_time")

# Epoch milliseconds stay below this until the year 2286; larger values indicate a finer unit.
_MILLIS_LIMIT = 10**13

# Nearly all predictions have a shorter lead time than this. Affects performance only, not results.
_MAX_TYPICAL_LEAD_MILLIS = 3 * HOUR * 1000

_PREDICTION_RULES = required(PREDICTION.names) + [
    ValidationRule(field, "malformed", f"{field} < 0 OR {field} >= {_MILLIS_LIMIT}")
    for field in _EPOCH_FIELDS
]


def conform_predictions(messages: DataFrame) -> ConformResult:
    """Reject predictions with missing fields or out-of-range epochs; cast epochs to timestamps."""
    valid, rejected = validate_rows(messages, _PREDICTION_RULES)
    timestamps = {
        field: try_epoch_to_timestamp(F.col(field), per_second=1000)
        for field in _EPOCH_FIELDS
    }
    return ConformResult(valid.withColumns(timestamps), rejected)


def conform_feed_stops(messages: DataFrame) -> ConformResult:
    """Reject stop mapping rows without a tag. Other fields remain strings."""
    return validate_rows(messages, required(["tag"]))


PREDICTIONS = Feed(
    "predictions",
    conform_predictions,
    ("message_id",),
    ("published_epoch_time", "seq_no"),
)
FEED_STOPS = Feed("feed_stops", conform_feed_stops, ("tag",), ("seq_no",))


def get_recent_predictions(messages: DataFrame, as_of: datetime) -> DataFrame:
    """Return a subset of the prediction table covering all arrivals at or after ``as_of``.

    Deduplicating the full history would shuffle all of it. If a message has a version from the
    last few hours, its latest version is also in that window, so older versions matter only for
    the few messages with a long lead time. Their IDs are materialized first so that Spark has
    accurate size statistics and can look up their versions without a shuffle.
    """
    as_of_millis = to_epoch_micros(as_of) // 1000
    is_recent = F.col("published_epoch_time") >= as_of_millis - _MAX_TYPICAL_LEAD_MILLIS
    older = messages.filter(~is_recent)
    long_lead_ids = older.filter(
        F.col("arriving_on_epoch_time") >= as_of_millis
    ).select("message_id")
    long_lead_versions = lookup(
        older, materialize(long_lead_ids.distinct()), "message_id", "left_semi"
    )
    return PREDICTIONS.current(
        messages.filter(is_recent).unionByName(long_lead_versions)
    )


def get_feed_stop_positions(feed_stops: DataFrame) -> DataFrame:
    """Return ``tag``, ``id`` and ``position`` (null unless both coordinates are numeric)."""
    stop_position = position(plain_decimal("latitude"), plain_decimal("longitude"))
    return feed_stops.select("tag", "id", stop_position.alias("position"))
