"""Optimization fences that hide column expressions from the Catalyst optimizer."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_fenced(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but behind an optimization fence.

    The columns are emitted by a single-row generator, which needs no shuffle, so downstream filters
    use the computed values. Otherwise, predicate pushdown would duplicate each expression, and the
    optimizer would infer exponentially many constraints from a predicate on many such columns.
    """
    fenced = F.inline(F.array(F.struct(*columns.values()))).alias(*columns)
    if columns.keys().isdisjoint(rows.columns):
        return rows.select("*", fenced)
    return rows.select(*[name for name in rows.columns if name not in columns], fenced)


def fence(rows: DataFrame, *names: str) -> DataFrame:
    """Put the named columns behind an optimization fence without changing their values.

    Spark won't inline their expressions into downstream filters or assume that the rows are still
    partitioned by them. The fenced columns move to the front of the schema.
    """
    fenced_sql = ", ".join(map(_quote_identifier, names))
    other_columns = [
        _quote_identifier(name) for name in rows.columns if name not in names
    ]
    return rows.selectExpr(f"inline(array(struct({fenced_sql})))", *other_columns)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
