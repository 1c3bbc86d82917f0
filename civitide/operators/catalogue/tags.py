"""Topic tag vocabulary and entity classifications for the catalogue."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitide.functions.text import says_true
from civitide.operators.joins import lookup


class TagRules(NamedTuple):
    """Rules for building the tag vocabulary, which is then applied to all portals."""

    # Site name substrings that select the portals whose topics and English keywords become tags.
    topic_portal: str = "toronto"
    keyword_portal: str = "ontario"
    # A keyword's occurrence count must exceed this threshold.
    keyword_cut_off: int = 5
    # (substring, tag) pairs: a keyword containing the substring is normalized to the tag.
    keyword_folds: tuple[tuple[str, str], ...] = (
        ("health", "health"),
        ("covid", "health"),
    )
    # Existing tags were created without trimming, so "a, b" produced "a" and "_b".
    trim_tags: bool = False


def count_frequent_keywords(
    visits: DataFrame, rules: TagRules = TagRules()
) -> DataFrame:
    """Count the keyword portal's normalized keywords and keep those above the threshold."""
    return (
        _filter_by_portal(visits, rules.keyword_portal)
        .select(F.explode(_keywords(rules)).alias("keyword"))
        .groupBy("keyword")
        .agg(F.count("keyword").alias("occurrences"))
        .filter(F.isnotnull("keyword") & (F.col("occurrences") > rules.keyword_cut_off))
    )


def tag_vocabulary(visits: DataFrame, rules: TagRules = TagRules()) -> DataFrame:
    """Return the allowed tags, flagging whether each comes from topics, keywords or both."""
    topics = _filter_by_portal(visits, rules.topic_portal).select(
        F.explode(_topics(rules)).alias("term"), F.lit(True).alias("is_topic")
    )
    keywords = count_frequent_keywords(visits, rules).selectExpr(
        "keyword AS term", "false AS is_topic"
    )
    return (
        topics.unionByName(keywords)
        .filter("term <> ''")
        .groupBy(_to_tag(F.col("term")).alias("tag"))
        .agg(
            F.bool_or("is_topic").alias("from_topics"),
            F.bool_or(~F.col("is_topic")).alias("from_keywords"),
        )
    )


def package_classifications(
    deduplicated_packages: DataFrame,
    vocabulary: DataFrame,
    rules: TagRules = TagRules(),
    always_classify: bool = False,
) -> DataFrame:
    """Return one row per package and classification: allowed tags, status and ``EXTERNAL``.

    By default, packages with no allowed tag are omitted. Set ``always_classify`` to assign
    the status and ``EXTERNAL`` classifications to every package.
    """
    terms = F.concat(
        F.coalesce(_topics(rules), F.array()), F.coalesce(_keywords(rules), F.array())
    )
    packages = deduplicated_packages.select(
        "qualified_name",
        F.when(says_true("is_retired"), "RETIRED").otherwise("ACTIVE").alias("status"),
        F.array_distinct(F.transform(terms, _to_tag)).alias("tags"),
    )
    candidates = packages.withColumn("tag", F.explode_outer("tags"))
    allowed_tags = vocabulary.selectExpr("tag", "tag AS allowed")
    classifications_sql = """inline(array(
        struct(allowed AS classification, 'topic' AS supertype),
        struct(status AS classification, 'status' AS supertype),
        struct('EXTERNAL' AS classification, string(NULL) AS supertype)))"""
    return (
        lookup(candidates, allowed_tags, "tag", "left" if always_classify else "inner")
        .selectExpr("qualified_name", classifications_sql)
        .filter("classification IS NOT NULL")
        .distinct()
    )


def propagate_classifications(
    resources: DataFrame, classifications: DataFrame
) -> DataFrame:
    """Propagate each package's classifications to its resource entities."""
    classifications = classifications.withColumnRenamed(
        "qualified_name", "package_qualified_name"
    )
    return lookup(resources, classifications, "package_qualified_name").select(
        "entity_type",
        "qualified_name",
        "classification",
        "supertype",
        "package_qualified_name",
        F.lit(True).alias("inherited"),
    )


def _filter_by_portal(visits: DataFrame, portal: str) -> DataFrame:
    return visits.filter(F.lower("site_name").contains(portal))


def _to_tag(term: Column) -> Column:
    return F.translate(term, " ", "_")


def _topics(rules: TagRules) -> Column:
    topics = F.split(F.lower("topics"), ",")
    return (
        F.transform(topics, lambda topic: F.trim(topic)) if rules.trim_tags else topics
    )


def _keywords(rules: TagRules) -> Column:
    def normalize_keyword(keyword: Column) -> Column:
        keyword = F.lower(F.trim(keyword) if rules.trim_tags else keyword)
        replacements = [
            F.when(keyword.contains(word), tag) for word, tag in rules.keyword_folds
        ]
        return F.coalesce(*replacements, keyword)

    return F.transform("keywords.en", normalize_keyword)
