"""Build site and organization entities from portal replies. Both are insert-only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitide.functions.strict_json import extract_document, is_complete, parse_document
from civitide.functions.text import is_non_empty, slug
from civitide.operators.catalogue.entities import (
    blanks_to_null,
    one_per_name,
    build_qualified_name,
)
from civitide.operators.joins import lookup
from civitide.schemas import BOOLEAN, PORTAL, PORTAL_RESPONSES, record

_REQUEST_KEY = ["site_name", "argument"]


def answers(replies: DataFrame, endpoint: str) -> DataFrame:
    """Return an endpoint's successful replies (status 200, complete JSON) with their ``result``."""
    schema = PORTAL_RESPONSES[endpoint]
    parsed = F.col("_parsed")
    return (
        replies.filter((F.col("endpoint") == endpoint) & (F.col("status") == 200))
        .withColumn("_parsed", parse_document("body", schema))
        .filter(is_complete(parsed))
        .withColumn("result", extract_document(parsed, schema)["result"])
        .drop("_parsed", "body")
    )


def mark_answers(replies: DataFrame) -> DataFrame:
    """Add ``is_answer`` to flag successful replies from any endpoint; see :func:`answers`."""
    has_complete_body = is_complete(F.col("_parsed"))
    return (
        replies.withColumn("_parsed", parse_document("body", record(success=BOOLEAN)))
        .withColumn("is_answer", F.col("status").eqNullSafe(200) & has_complete_body)
        .drop("_parsed")
    )


def extract_listed_organizations(replies: DataFrame) -> DataFrame:
    """Return distinct pairs of ``site_name`` and listed organization slug (as ``argument``)."""
    listings = answers(replies, "organization_list")
    return (
        listings.select("site_name", F.explode("result").alias("argument"))
        .dropna()
        .distinct()
    )


def unanswered_organizations(replies: DataFrame) -> DataFrame:
    """Return listed organizations with no fetched details; their packages will be rejected."""
    fetched = answers(replies, "organization_show").select(*_REQUEST_KEY).distinct()
    missing = extract_listed_organizations(replies).join(
        fetched, _REQUEST_KEY, "left_anti"
    )
    return missing.withColumnRenamed("argument", "org_slug")


def build_site_entities(replies: DataFrame, owner: str) -> DataFrame:
    """Build one site entity per portal from its first reply."""
    portals = replies.groupBy(*PORTAL.names).agg(F.min("seq_no").alias("seq_no"))
    return (
        one_per_name(
            portals.withColumn("qualified_name", _site_qualified_name()),
            "seq_no",
            False,
        )
        .select(
            "qualified_name",
            F.col("site_name").alias("name"),
            F.col("site_name").alias("ckan_site_name"),
            F.lit(owner).alias("owner"),
            "api_url",
            "site_url",
            "portal_url",
        )
        .transform(blanks_to_null)
    )


def build_organization_entities(replies: DataFrame, owner: str) -> DataFrame:
    """Build one entity per listed organization from its first successful reply."""
    return (
        answers(replies, "organization_show")
        .filter(is_non_empty("result.name"))
        .transform(
            lookup, extract_listed_organizations(replies), _REQUEST_KEY, "left_semi"
        )
        .withColumn(
            "qualified_name", build_qualified_name("result.name", slug("site_name"))
        )
        .transform(one_per_name, "seq_no", False)
        .select(
            "qualified_name",
            _site_qualified_name().alias("site_qualified_name"),
            F.col("result.display_name").alias("name"),
            F.col("result.display_name").alias("title"),
            F.col("site_name").alias("ckan_site_name"),
            F.lit(owner).alias("owner"),
            F.concat(F.lit("Organization belongs to "), "site_name").alias(
                "description"
            ),
            "result.approval_status",
            "result.state",
        )
        .transform(blanks_to_null)
    )


def _site_qualified_name() -> Column:
    return F.concat(slug("site_name"), F.lit("@external"))
