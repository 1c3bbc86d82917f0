"""Validate incoming posts and conform them to the post table schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitide.functions.times import try_epoch_to_timestamp
from civitide.operators.conform import (
    ConformResult,
    Feed,
    ValidationRule,
    validate_rows,
    required,
)
from civitide.schemas import POST

# Fields that may be missing from a valid post.
OPTIONAL_FIELDS = (
    "full_text",
    "possibly_sensitive",
    "hashtags",
    "user_location",
    "user_url",
    "user_description",
    "user_translator_type",
    "retweet_of_id",
    "in_reply_to_id",
    "in_reply_to_screen_name",
    "in_reply_to_user_id",
)

_VALID_TIMESTAMP_CONDITION = r"timestamp_ms RLIKE r'\A[0-9]{1,13}\z'"
_RULES = [
    *required(name for name in POST.names if name not in OPTIONAL_FIELDS),
    ValidationRule("timestamp_ms", "malformed", f"NOT {_VALID_TIMESTAMP_CONDITION}"),
]


def cast_to_table_types(posts: DataFrame) -> DataFrame:
    """Cast ``timestamp_ms`` to timestamp (null if invalid) and ``in_reply_to_user_id`` to string."""
    millis = F.expr(
        f"IF({_VALID_TIMESTAMP_CONDITION}, try_cast(timestamp_ms AS BIGINT), NULL)"
    )
    return posts.withColumns(
        {
            "timestamp_ms": try_epoch_to_timestamp(millis, per_second=1000),
            "in_reply_to_user_id": F.col("in_reply_to_user_id").cast("string"),
        }
    )


def conform_posts(messages: DataFrame) -> ConformResult:
    """Validate required fields and timestamps, then cast the valid posts to the table's types."""
    valid, rejected = validate_rows(messages, _RULES)
    return ConformResult(cast_to_table_types(valid), rejected)


# Archived copies have a null received_at, so deduplication prefers the more complete live record.
POSTS = Feed("posts", conform_posts, ("id",), ("timestamp_ms", "seq_no", "received_at"))
