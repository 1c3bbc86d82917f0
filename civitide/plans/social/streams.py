"""Streaming plans for posts. Each processes all available raw data and returns its stored result."""

from pyspark.sql import DataFrame, SparkSession

from civitide.defaults import NUM_BATCHES
from civitide.plans import inputs
from civitide.streaming.posts import AuthorProfiles, OfficialResponses, PostReport


def stream_post_report(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Incrementally update the post table and its report."""
    return _run_posts_job(spark, data_dir, PostReport, store, batches)


def stream_author_profiles(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Maintain one current profile per author as posts and edits arrive."""
    store = inputs.resolve_store_path(spark, store)
    job = AuthorProfiles(spark, store)
    return inputs.run_incremental_job(
        spark, data_dir, "posts", job, store, batches, job.changes
    )


def stream_official_responses(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Join rider posts to the official replies they receive within two hours."""
    return _run_posts_job(spark, data_dir, OfficialResponses, store, batches)


def _run_posts_job(
    spark: SparkSession, data_dir: str, job_class: type, store: str | None, batches: int
) -> DataFrame:
    store = inputs.resolve_store_path(spark, store)
    return inputs.run_incremental_job(
        spark, data_dir, "posts", job_class(spark, store), store, batches
    )
