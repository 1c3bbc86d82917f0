"""Reporting views of posts and their authors. All functions operate on the post table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitide.defaults import TIMEZONE
from civitide.functions.times import MINUTE, time_bucket_index, to_local_timestamp
from civitide.operators.ordered import (
    following,
    last_non_null_before,
    count_after,
    count_before,
    scan,
)
from civitide.operators.ranking import latest_per_key
from civitide.scratch import materialize

# The transit agency's own accounts. The first one publishes service notices.
OFFICIAL_ACCOUNTS = ("TTCnotices", "TTChelps", "TTCNewsroom", "TTCplanning")

# Base URL for account and post links.
SITE_URL = "https://www.twitter.com/"

# (substring, canonical name) used to normalize user locations. Matching is case-insensitive.
HOME_CITY = ("toronto", "Toronto, Ontario")

# Profile columns tracked for change history.
_TRACKED_COLUMNS = ("user_screen_name", "user_name", "user_location", "user_verified")


def is_official(accounts: Sequence[str] = OFFICIAL_ACCOUNTS) -> Column:
    """Return whether the author's screen name exactly matches one of ``accounts``. Never null."""
    return F.coalesce(F.col("user_screen_name").isin(*accounts), F.lit(False))


def content() -> Column:
    """Return the post's ``full_text``, falling back to ``text``."""
    return F.coalesce("full_text", "text")


def post_report(
    posts: DataFrame,
    accounts: Sequence[str] = OFFICIAL_ACCOUNTS,
    also: Sequence[str] = (),
) -> DataFrame:
    """Return each post with its handle, URL, content, flags and type, plus the ``also`` columns."""
    is_retweet = F.isnotnull("retweet_of_id")
    is_reply = F.isnotnull("in_reply_to_id")
    post_type = F.when(is_reply, "reply").when(is_retweet, "retweet").otherwise("first")
    return posts.select(
        "user_screen_name",
        _handle(),
        content().alias("content"),
        F.concat(_account_url(), F.lit("/status/"), "id").alias("tweet_url"),
        is_official(accounts).alias("from_ttc"),
        is_official(accounts[:1]).alias("is_notice"),
        is_retweet.alias("is_retweet"),
        is_reply.alias("is_reply"),
        post_type.alias("tweet_type"),
        "user_name",
        "retweet_of_id",
        "in_reply_to_id",
        "in_reply_to_screen_name",
        "in_reply_to_user_id",
        "quote_count",
        "reply_count",
        "retweet_count",
        "favorite_count",
        "user_url",
        "user_location",
        "user_followers_count",
        "user_favourites_count",
        "user_verified",
        "user_statuses_count",
        "user_created_at",
        "hashtags",
        "user_protected",
        "possibly_sensitive",
        "id",
        "timestamp_ms",
        *also,
    )


def author_profiles(
    posts: DataFrame,
    zone: str = TIMEZONE,
    accounts: Sequence[str] = OFFICIAL_ACCOUNTS,
    always_exclude_official: bool = False,
) -> DataFrame:
    """Return each author's profile as of their latest post that is not marked sensitive.

    By default, an official account's post is eligible only if ``possibly_sensitive`` is null.
    Set ``always_exclude_official`` to exclude those accounts entirely.
    """
    eligible = posts.filter(is_profile_eligible(accounts, always_exclude_official))
    return latest_per_key(eligible, ["user_id"], ["timestamp_ms", "id"]).select(
        profile(zone)
    )


def is_profile_eligible(
    accounts: Sequence[str] = OFFICIAL_ACCOUNTS, always_exclude_official: bool = False
) -> Column:
    """Return whether a post is eligible for :func:`author_profiles`."""
    is_sensitive = F.col("possibly_sensitive")
    passes_account_filter = ~is_official(accounts)
    if not always_exclude_official:
        passes_account_filter |= is_sensitive.isNull()
    return passes_account_filter & ~is_sensitive.eqNullSafe(True)


def profile(zone: str = TIMEZONE) -> list[Column | str]:
    """Return the author profile columns to select from a post."""
    city_substring, canonical_name = HOME_CITY
    normalized_location = F.coalesce(
        F.when(F.lower("user_location").contains(city_substring), canonical_name),
        "user_location",
    )
    return [
        "user_id",
        "user_screen_name",
        _handle(),
        _account_url().alias("handle_url"),
        "user_name",
        "user_url",
        "user_location",
        "user_followers_count",
        "user_favourites_count",
        normalized_location.alias("user_location_clean"),
        "user_verified",
        "user_statuses_count",
        "user_created_at",
        "hashtags",
        "user_protected",
        "possibly_sensitive",
        content().alias("last_tweet"),
        "id",
        to_local_timestamp("timestamp_ms", zone).alias("timestamp_ms"),
    ]


def build_profile_history(posts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each author's handle, name, location and verified status."""
    scan_options = {
        "keys": ["user_id"],
        "order": ["timestamp_ms", "id"],
        "block": time_bucket_index("timestamp_ms", 10 * MINUTE),
    }
    profiles = posts.select(
        "user_id", "timestamp_ms", "id", F.struct(*_TRACKED_COLUMNS).alias("profile")
    )
    with_previous = scan(
        profiles,
        **scan_options,
        former=last_non_null_before("profile"),
        later_posts=count_after(),
    )
    changes = materialize(with_previous.filter("NOT profile <=> former").drop("former"))
    next_version = following(F.struct("timestamp_ms", "later_posts"))
    return scan(
        changes, **scan_options, earlier=count_before(), successor=next_version
    ).selectExpr(
        "user_id",
        "int(earlier + 1) AS version_no",
        "profile.*",
        "timestamp_ms AS valid_from",
        "successor.timestamp_ms AS valid_to",
        "later_posts - coalesce(successor.later_posts, -1) AS posts",
    )


def _handle() -> Column:
    return F.concat(F.lit("@"), "user_screen_name").alias("user_twitter_handle")


def _account_url() -> Column:
    return F.concat(F.lit(SITE_URL), "user_screen_name")
