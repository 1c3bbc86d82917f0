"""Dataset discovery: facet counts, keyword search and stale dataset detection."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitide.functions.text import words
from civitide.functions.times import DAY, timestamp_literal, seconds_between
from civitide.operators.joins import lookup
from civitide.operators.ranking import top_per_key
from civitide.scratch import materialize_measured

# Maximum number of days between updates for each declared refresh rate.
REFRESH_DAYS = {
    "daily": 1,
    "weekly": 7,
    "monthly": 31,
    "quarterly": 92,
    "annually": 366,
    "yearly": 366,
}

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75


def count_facets(
    packages: DataFrame, classifications: DataFrame, resources: DataFrame
) -> DataFrame:
    """Count packages for each combination of portal, topic and format; null is a wildcard.

    A package appears exactly once per matching combination, so plain counts can replace distinct
    counts and benefit from partial aggregation before the shuffle.
    """
    topics = classifications.filter("supertype = 'topic'").selectExpr(
        "qualified_name", "classification AS topic"
    )
    formats = resources.filter("format IS NOT NULL").selectExpr(
        "package_qualified_name AS qualified_name", "format"
    )

    def add_wildcard_rows(df: DataFrame) -> DataFrame:
        return df.unionByName(
            packages.select("qualified_name"), allowMissingColumns=True
        )

    site_or_wildcard = F.explode(
        F.array_distinct(F.array("ckan_site_name", F.lit(None)))
    )
    facets = ["ckan_site_name", "topic", "format"]
    return (
        packages.select("qualified_name", "ckan_site_name", "is_retired")
        .join(add_wildcard_rows(topics), "qualified_name")
        .join(add_wildcard_rows(formats.distinct()), "qualified_name")
        .withColumn("ckan_site_name", site_or_wildcard)
        .groupBy(*facets)
        .agg(
            F.count("*").alias("packages"),
            F.count_if("is_retired").alias("retired_packages"),
        )
    )


def search(packages: DataFrame, queries: Sequence[str], top_k: int = 20) -> DataFrame:
    """Return the ``top_k`` packages per query, ranked by BM25 over their full title and notes.

    Each document is scanned once and reduced to its length and the query terms it contains.
    """
    query_terms = F.array_distinct(words(F.lit(" ".join(queries))))
    matched_tokens = F.filter(
        "tokens", lambda token: F.array_contains(query_terms, token)
    )
    documents, corpus_stats = materialize_measured(
        packages.select(
            "qualified_name", words(F.concat_ws(" ", "title", "notes")).alias("tokens")
        )
        .withColumn("length", F.size("tokens"))
        .withColumn("tokens", matched_tokens),
        size=F.count("*"),
        mean_length=F.avg("length"),
    )
    postings = (
        documents.withColumn("token", F.explode("tokens"))
        .groupBy("qualified_name", "length", "token")
        .agg(F.count("*").alias("repeats"))
    )
    doc_freq = F.count("*")
    idf = F.log1p((corpus_stats["size"] - doc_freq + 0.5) / (doc_freq + 0.5))
    matching_queries = F.filter(
        F.lit(list(dict.fromkeys(queries))).cast("array<string>"),
        lambda query: F.array_contains(words(query), F.col("token")),
    )
    terms = postings.groupBy("token").agg(idf.alias("rarity"))

    relative_length = F.col("length") / F.lit(corpus_stats["mean_length"])
    len_norm = (relative_length * _LENGTH_WEIGHT + (1 - _LENGTH_WEIGHT)) * _SATURATION
    weight = (
        F.col("rarity")
        * (_SATURATION + 1)
        * F.col("repeats")
        / (F.col("repeats") + len_norm)
    )
    # Round to nine decimals so that floating-point summation order does not break ties.
    order = [F.round("score", 9).desc(), "qualified_name"]
    return (
        lookup(
            postings, terms.withColumn("search", F.explode(matching_queries)), "token"
        )
        .groupBy("search", "qualified_name")
        .agg(F.sum(weight).alias("score"))
        .transform(top_per_key, ["search"], order, top_k)
        .select("search", "position", "qualified_name", "score")
    )


def find_stale_datasets(
    packages: DataFrame, resources: DataFrame, as_of: datetime
) -> DataFrame:
    """Return active packages that were not updated within their declared refresh interval."""
    rate = F.col("refresh_rate")
    max_age = F.coalesce(
        *[F.when(rate == name, days) for name, days in REFRESH_DAYS.items()]
    )
    last_updates = resources.groupBy(
        F.col("package_qualified_name").alias("qualified_name")
    ).agg(F.max("last_modified").alias("last_modified"))
    last_changed = F.timestamp_millis(F.coalesce("last_modified", "date_published"))
    age = F.floor(seconds_between(last_changed, timestamp_literal(as_of)) / DAY)
    return (
        packages.filter(~F.col("is_retired") & rate.isin(*REFRESH_DAYS))
        .join(last_updates, "qualified_name", "left")
        .select(
            "qualified_name",
            "org_qualified_name",
            "owner",
            "refresh_rate",
            max_age.alias("allowed_days"),
            last_changed.alias("last_changed"),
            age.cast("int").alias("age_days"),
        )
        .filter("age_days > allowed_days")
    )
