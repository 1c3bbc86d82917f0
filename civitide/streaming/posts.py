"""Streaming jobs that maintain report tables for posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitide.defaults import TIMEZONE
from civitide.functions.times import DAY, time_bucket_index
from civitide.operators.joins import lookup
from civitide.operators.ranking import latest_per_key
from civitide.operators.social import conversations, reports
from civitide.operators.social.feed import POSTS, conform_posts
from civitide.sinks.feed_table import FeedTable
from civitide.sinks.keyed_table import KeyedTable


class PostReport:
    """Maintains the post table and its report.

    Report rows carry the same version columns as the posts, so updates read neither table.
    """

    name = "post_report"

    def __init__(self, spark: SparkSession, root: str):
        self.posts = FeedTable(spark, root, POSTS)
        self.report = KeyedTable(
            spark, f"{root}/{self.name}", POSTS.keys, POSTS.version
        )

    def apply(self, messages: DataFrame) -> None:
        """Process one micro-batch of post messages."""
        self.report.upsert(
            reports.post_report(self.posts.apply(messages), also=POSTS.hidden)
        )

    def read(self) -> DataFrame:
        """Return one row per post."""
        return self.report.read().drop(*POSTS.hidden)


class AuthorProfiles:
    """Maintains the current profile of each author.

    Spark's state store tracks each post's latest version, so :meth:`changes` detects edits without
    reading history. A new post is then compared only against profiles at least as recent as it is.
    An author's older posts are scanned only when an edit retracts a previously eligible post.
    """

    name = "author_profiles"

    def __init__(self, spark: SparkSession, root: str, zone: str = TIMEZONE):
        self.zone = zone
        self.posts = KeyedTable(spark, f"{root}/newest_posts", ["id"])
        self.profiles = KeyedTable(
            spark, f"{root}/{self.name}", ["user_id"], by_day=True
        )

    def changes(self, messages: DataFrame) -> DataFrame:
        """Build the change stream for :meth:`apply`.

        Each row has a post's latest version and the authors it is no longer eligible for.
        """
        is_eligible = reports.is_profile_eligible().alias("eligible")
        sent_at = F.col("timestamp_ms").alias("sent_at")
        version = F.struct(sent_at, "seq_no", is_eligible, *reports.profile(self.zone))
        eligible_ids = F.array(
            F.when(F.col("newest.eligible"), F.col("newest.user_id"))
        )
        return (
            conform_posts(messages)
            .valid.groupBy("id")
            .agg(
                F.max(version).alias("newest"),
                F.collect_set(F.when(is_eligible, F.col("user_id"))).alias(
                    "ever_shown"
                ),
            )
            .select(
                "newest.*",
                F.array_except("ever_shown", eligible_ids).alias("withdrawn_from"),
            )
            .withColumn("day", time_bucket_index("sent_at", DAY))
        )

    def apply(self, changes: DataFrame) -> None:
        """Process one micro-batch from :meth:`changes`."""
        batch, stale = self.posts.upsert(changes), None
        candidates = batch.filter("eligible")
        if self.profiles.exists():
            candidates = candidates.unionByName(self.profiles.read_rivals(candidates))
            retracted_users = batch.select(
                F.explode("withdrawn_from").alias("user_id")
            ).distinct()
            if not retracted_users.isEmpty():
                stale = self.profiles.read_keys(retracted_users)
                history = self.posts.read_where(
                    self.posts.matching(retracted_users)
                ).filter("eligible")
                unaffected = lookup(candidates, retracted_users, "user_id", "left_anti")
                candidates = history.unionByName(unaffected)
        latest = latest_per_key(candidates, ["user_id"], ["sent_at", "id", "seq_no"])
        self.profiles.upsert(latest, replacing=stale)

    def read(self) -> DataFrame:
        """Return one row per author with an eligible post."""
        return self.profiles.read().drop(
            "sent_at", "seq_no", "eligible", "withdrawn_from", "day"
        )


class OfficialResponses:
    """Matches rider posts to official replies sent within the response window.

    Both sides are keyed by the rider's post id, so arrival order doesn't matter. They are
    partitioned by day, so only the partitions that could contain a match are read.
    """

    name = "official_responses"

    def __init__(self, spark: SparkSession, root: str):
        pair_keys = ["post_id", "reply_id"]
        exchange_keys = ["day", *pair_keys, "sent_at"]
        self.exchanges = KeyedTable(
            spark, f"{root}/exchanges", exchange_keys, by_day=True
        )
        self.pairs = KeyedTable(spark, f"{root}/{self.name}", pair_keys, ["promptness"])

    def apply(self, messages: DataFrame) -> None:
        """Process one micro-batch of post messages."""
        batch = conversations.exchanges(conform_posts(messages).valid)
        batch = self.exchanges.upsert(
            batch.withColumn("day", time_bucket_index("sent_at", DAY))
        )
        bounds = [sign * conversations.RESPONSE_WINDOW_SECONDS for sign in (-1, 1)]
        days = F.sequence(
            *[F.floor((F.unix_seconds("sent_at") + bound) / DAY) for bound in bounds]
        )
        affected = self.exchanges.read_keys(
            batch.select(F.explode(days).alias("day"), "post_id")
        )
        pairs = conversations.official_responses(affected)
        self.pairs.upsert(pairs.withColumn("promptness", -F.col("response_millis")))

    def read(self) -> DataFrame:
        """Return one row per post and reply."""
        return self.pairs.read().drop("promptness")
