"""Reply and retweet analytics: threads, notice reach, response times and author influence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitide.functions.times import HOUR
from civitide.operators.graph import find_roots, page_rank
from civitide.operators.joins import (
    as_of_join,
    salted_group_totals,
    lookup,
    salt,
    salted_lookup,
)
from civitide.operators.social.reports import OFFICIAL_ACCOUNTS, is_official
from civitide.scratch import materialize

# Maximum delay for an official reply to count as a response to a rider's post.
RESPONSE_WINDOW_SECONDS = 2 * HOUR


def build_reply_threads(posts: DataFrame) -> DataFrame:
    """Return the root post, reply depth and thread size for each post.

    ``root_is_reply`` indicates that the thread's true root is missing from the table. Posts whose
    parent chain contains a cycle get nulls in all thread columns.
    """
    nodes = posts.selectExpr("id AS node", "in_reply_to_id")
    parent_lookup = nodes.selectExpr("node AS in_reply_to_id", "node AS parent")
    parent_links = materialize(
        lookup(
            nodes.filter("in_reply_to_id IS NOT NULL"),
            parent_lookup,
            "in_reply_to_id",
            "left",
        )
        .unionByName(nodes.filter("in_reply_to_id IS NULL"), allowMissingColumns=True)
        .selectExpr("node", "parent", "in_reply_to_id IS NOT NULL AS is_reply")
    )
    nodes_with_roots = find_roots(parent_links).select("*", salt("node"))
    thread_stats = salted_group_totals(
        nodes_with_roots,
        "root",
        root_is_reply=F.bool_or(F.expr("depth = 0 AND is_reply")),
        thread_size=F.count("*"),
    )
    return (
        parent_links.select("node")
        .join(nodes_with_roots.join(thread_stats, ["root", "salt"]), "node", "left")
        .selectExpr(
            "node AS id",
            "root AS root_id",
            "int(depth) AS depth",
            "root_is_reply",
            "thread_size",
        )
    )


def compute_notice_reach(
    posts: DataFrame, account: str = OFFICIAL_ACCOUNTS[0]
) -> DataFrame:
    """Count each notice's direct retweets and replies, and sum its retweeters' followers."""
    notices = posts.filter(is_official([account]) & F.isnull("retweet_of_id"))
    retweets = (
        posts.filter("retweet_of_id IS NOT NULL")
        .groupBy("retweet_of_id", "user_id")
        .agg(
            F.count("*").alias("times"),
            F.max("user_followers_count").alias("followers"),
            F.min("timestamp_ms").alias("first_at"),
        )
        .groupBy(F.col("retweet_of_id").alias("id"))
        .agg(
            F.sum("times").alias("retweets"),
            F.count("*").alias("retweeters"),
            F.sum("followers").alias("follower_reach"),
            F.min("first_at").alias("first_at"),
        )
    )
    replies = posts.groupBy(F.col("in_reply_to_id").alias("id")).agg(
        F.count("*").alias("replies")
    )
    count_columns = ["retweets", "replies", "retweeters", "follower_reach"]
    return (
        notices.selectExpr("id", "timestamp_ms AS posted_at")
        .join(retweets, "id", "left")
        .join(replies, "id", "left")
        .fillna(0, count_columns)
        .selectExpr(
            "id",
            "posted_at",
            *count_columns,
            "unix_millis(first_at) - unix_millis(posted_at) AS first_retweet_millis",
        )
    )


def exchanges(
    post_versions: DataFrame, accounts: Sequence[str] = OFFICIAL_ACCOUNTS
) -> DataFrame:
    """Project post versions to ``(post_id, reply_id, sent_at)``. Each row is either a rider's
    post, with a null ``reply_id``, or an official reply to the post ``post_id``."""
    is_official_post = is_official(accounts)
    return post_versions.select(
        F.when(is_official_post, F.col("in_reply_to_id"))
        .otherwise(F.col("id"))
        .alias("post_id"),
        F.when(is_official_post, F.col("id")).alias("reply_id"),
        F.col("timestamp_ms").alias("sent_at"),
    ).filter("post_id IS NOT NULL")


def official_responses(
    events: DataFrame, within_seconds: int = RESPONSE_WINDOW_SECONDS
) -> DataFrame:
    """Compute the minimum response time for each rider post and official reply.

    ``events`` is the output of :func:`exchanges`. Replies slower than ``within_seconds`` are
    excluded. The minimum always comes from the post's latest version before the reply, so an
    as-of join finds it without cross joining their versions.
    """
    replies = events.filter("reply_id IS NOT NULL")
    rider_posts = (
        events.filter("reply_id IS NULL")
        .selectExpr("post_id", "sent_at AS asked_at")
        .distinct()
    )
    answered_posts = lookup(
        rider_posts, replies.select("post_id").distinct(), "post_id", "left_semi"
    )
    return (
        as_of_join(
            replies,
            answered_posts,
            ["post_id"],
            "sent_at",
            "asked_at",
            within_seconds,
            "inner",
        )
        .groupBy("post_id", "reply_id")
        .agg(
            F.min(F.unix_millis("sent_at") - F.unix_millis("asked_at")).alias(
                "response_millis"
            )
        )
    )


def compute_author_influence(posts: DataFrame) -> DataFrame:
    """Compute each author's PageRank in the retweet and reply graph, scaled to a mean of 1."""
    posts = materialize(
        posts.select("id", "user_id", "retweet_of_id", "in_reply_to_id")
    )
    edges = materialize(
        posts.selectExpr(
            "user_id AS source", "explode(array(retweet_of_id, in_reply_to_id)) AS id"
        )
        .filter("id IS NOT NULL")
        .transform(
            salted_lookup, posts.selectExpr("id", "user_id AS target"), "id", "source"
        )
        .filter("source <> target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    in_weights = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("in_weight")
    )
    return (
        page_rank(posts.selectExpr("user_id AS node").distinct(), edges)
        .join(in_weights, "node", "left")
        .selectExpr(
            "node AS user_id",
            "coalesce(in_weight, 0) AS in_weight",
            "rank AS influence",
        )
    )
