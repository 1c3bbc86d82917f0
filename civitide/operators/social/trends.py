"""Route mentions, hashtag trends and distinct author counts, computed from the post table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitide.defaults import TIMEZONE
from civitide.functions import ColumnOrName
from civitide.functions.times import local_date
from civitide.operators.ranking import top_per_key

# Each HyperLogLog sketch has 2**14 registers: at most 16 kB, with a standard error of 0.8%.
_SKETCH_BITS = 14


def extract_route_mentions(text: ColumnOrName) -> Column:
    """Extract the distinct route numbers from mentions such as ``route 77``, ignoring case."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(r"(?i)(?<!\w)route (\d+)(?!\w)"))
    )


def compute_hashtag_trends(
    posts: DataFrame, top_n: int = 10, zone: str = TIMEZONE
) -> DataFrame:
    """Return each day's ``top_n`` hashtags by post count, along with the previous day's count."""
    tags = F.array_distinct(
        F.transform(F.split(F.lower("hashtags"), ","), lambda tag: F.trim(tag))
    )
    # After aggregation a hashtag has one row per day, so partitions stay small even for hot keys.
    hashtag_window = Window.partitionBy("hashtag").orderBy(F.unix_date("local_date"))
    previous_posts = F.sum("posts").over(hashtag_window.rangeBetween(-1, -1))
    return (
        posts.select(
            local_date("timestamp_ms", zone).alias("local_date"),
            F.explode(F.array_remove(tags, "")).alias("hashtag"),
            "user_id",
        )
        .groupBy("local_date", "hashtag")
        .agg(F.count("*").alias("posts"), F.count_distinct("user_id").alias("authors"))
        .withColumn("previous_posts", F.coalesce(previous_posts, F.lit(0)))
        .transform(top_per_key, ["local_date"], [F.desc("posts"), "hashtag"], top_n)
        .select(
            "local_date", "hashtag", "position", "posts", "authors", "previous_posts"
        )
    )


def estimate_distinct_authors(posts: DataFrame, zone: str = TIMEZONE) -> DataFrame:
    """Estimate distinct authors per language for each day and its trailing 7-day window.

    Posts are scanned once to build daily HyperLogLog sketches, which are unioned for each window.
    """
    daily_sketches = posts.groupBy(
        "lang", local_date("timestamp_ms", zone).alias("day")
    ).agg(
        F.count("*").alias("posts"),
        F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("authors"),
    )
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.withColumn("age", F.explode(F.lit(list(range(7)))))
        .groupBy("lang", F.date_add("day", "age").alias("local_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("posts"))).alias("posts"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("authors"))).alias(
                "daily_authors"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("weekly_authors"),
        )
        .filter("posts IS NOT NULL")
    )
