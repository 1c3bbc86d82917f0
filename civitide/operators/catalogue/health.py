"""Diagnostics for incomplete harvests: failed API calls and invalid resource references."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitide.operators.catalogue.organizations import mark_answers
from civitide.operators.joins import lookup


def summarize_endpoint_health(replies: DataFrame) -> DataFrame:
    """Count failures by type, and calls that never succeeded, per portal and endpoint.

    Retries with the same argument count as a single call.
    """
    failure_exprs = {
        "timeouts": "status IS NULL",
        "errors": "status <> 200",
        "cut_off": "status = 200 AND NOT is_answer",
    }
    return (
        mark_answers(replies)
        .groupBy("site_name", "endpoint", "argument")
        .agg(
            F.count("*").alias("replies"),
            *[
                F.count_if(F.expr(expr)).alias(name)
                for name, expr in failure_exprs.items()
            ],
            F.bool_or("is_answer").alias("is_answered"),
        )
        .groupBy("site_name", "endpoint")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(~F.col("is_answered")).alias("unanswered_calls"),
            *[F.sum(name).alias(name) for name in ("replies", *failure_exprs)],
        )
    )


def find_invalid_source_references(resolved: DataFrame) -> DataFrame:
    """Return resources that reference a source but were loaded as entities rather than copies.

    ``problem`` says whether the source is the resource ``itself``, ``unknown`` on its portal,
    ``listed_later``, or ``a_copy``. These resources appear as duplicates in the catalogue.
    """
    sources = resolved.groupBy("site_name", F.col("resource_id").alias("pointer")).agg(
        F.min("visit").alias("first_seen")
    )
    problem = """CASE WHEN pointer = resource_id THEN 'itself'
        WHEN first_seen IS NULL THEN 'unknown'
        WHEN first_seen > visit THEN 'listed_later' ELSE 'a_copy' END AS problem"""
    invalid_refs = resolved.filter("pointer IS NOT NULL AND NOT is_copy")
    return lookup(invalid_refs, sources, ["site_name", "pointer"], "left").selectExpr(
        "seq_no",
        "resource_pos",
        "site_name",
        "resource_id",
        "pointer AS source_id",
        problem,
    )
