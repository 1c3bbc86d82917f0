"""Batch plans for loading the post table and reporting on it."""

from pyspark.sql import DataFrame, SparkSession

from civitide.defaults import NUM_BATCHES, TIMEZONE
from civitide.operators.social import conversations, reports, themes, trends
from civitide.operators.social.feed import POSTS
from civitide.plans import inputs


def post_table_upsert(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Upsert the latest valid version of each post into the post table."""
    return inputs.upsert_in_batches(
        spark, data_dir, POSTS, "received_at", store, batches
    )


def post_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post with its handle, URL, content, official-account flags and type."""
    return reports.post_report(_read_posts(spark, data_dir))


def author_profiles(
    spark: SparkSession, data_dir: str, zone: str = TIMEZONE
) -> DataFrame:
    """Return each author's profile as of their latest eligible post."""
    return reports.author_profiles(_read_posts(spark, data_dir), zone)


def author_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of each author's handle, name, location and verification status."""
    return reports.build_profile_history(_read_posts(spark, data_dir))


def hashtag_daily_trends(
    spark: SparkSession, data_dir: str, top: int = 10, zone: str = TIMEZONE
) -> DataFrame:
    """Return each day's most used hashtags with a day-over-day comparison."""
    return trends.compute_hashtag_trends(_read_posts(spark, data_dir), top, zone)


def distinct_authors_approx(
    spark: SparkSession, data_dir: str, zone: str = TIMEZONE
) -> DataFrame:
    """Estimate daily and trailing seven-day distinct author counts by language."""
    return trends.estimate_distinct_authors(_read_posts(spark, data_dir), zone)


def notice_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reach and propagation speed of each official service notice."""
    return conversations.compute_notice_reach(_read_posts(spark, data_dir))


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct conversation threads by tracing each reply to its root post."""
    return conversations.build_reply_threads(_read_posts(spark, data_dir))


def author_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authors by influence in the graph of retweets and replies."""
    return conversations.compute_author_influence(_read_posts(spark, data_dir))


def post_theme_discovery(
    spark: SparkSession, data_dir: str, max_themes: int = 20
) -> DataFrame:
    """Discover recurring themes and their keywords in rider posts, and assign each post a theme."""
    return themes.discover_themes(_read_posts(spark, data_dir), max_themes)


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.current(spark, data_dir, POSTS)
