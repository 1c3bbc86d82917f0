"""Find datastore tables whose schemas are similar enough to be analysed together."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitide.operators.joins import lookup, tiled_join
from civitide.scratch import materialize


def find_similar_schemas(
    dictionaries: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return table pairs whose column name sets have a Jaccard similarity >= ``threshold``.

    The result is exact. Many tables can share a template, so identical column sets are
    deduplicated before comparison. They are expanded into table pairs only at the end, with the
    work distributed across many tasks.
    """
    tables = materialize(build_column_sets(dictionaries))
    column_sets = materialize(
        tables.groupBy("set_id", "columns").agg(F.count("*").alias("tables"))
    )
    self_pairs = column_sets.filter("tables > 1").selectExpr(
        "set_id AS set_a",
        "set_id AS set_b",
        "size(columns) AS shared_columns",
        "1D AS similarity",
    )
    pairs = find_similar_sets(column_sets, threshold).unionByName(self_pairs)
    for side in "ab":
        members = tables.selectExpr(
            f"set_id AS set_{side}", f"qualified_name AS {side}"
        )
        pairs = tiled_join(pairs, members, [f"set_{side}"])
    return pairs.filter("set_a <> set_b OR a < b").selectExpr(
        "least(a, b) AS qualified_name_a",
        "greatest(a, b) AS qualified_name_b",
        "shared_columns",
        "similarity",
    )


def build_column_sets(dictionaries: DataFrame) -> DataFrame:
    """Return the distinct lowercase column names, and their hash, for each table with columns."""
    names = F.transform(
        F.array_compact("data_dictionary.name"), lambda name: F.lower(name)
    )
    columns = F.sort_array(F.array_distinct(names))
    return (
        dictionaries.select("qualified_name", columns.alias("columns"))
        .filter(F.size("columns") > 0)
        .withColumn("set_id", F.sha2(F.to_json("columns"), 256))
    )


def find_similar_sets(column_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of distinct ``(set_id, columns)`` rows that meet the similarity threshold.

    Candidates are generated by prefix filtering (Xiao, Wang, Lin and Yu, 2008). With each set's
    columns sorted by ascending frequency, two similar sets must have overlapping prefixes.
    Very common columns sort last and so generate no candidates.
    """

    def is_similar(overlap: Column, size_a: Column, size_b: Column) -> Column:
        return (
            overlap * threshold.denominator
            >= (size_a + size_b - overlap) * threshold.numerator
        )

    postings = column_sets.select("set_id", F.explode("columns").alias("name"))
    ranked = F.sort_array(F.collect_list(F.struct("count", "name")))
    size, remaining = F.col("size"), F.col("rest")
    prefixes = materialize(
        lookup(postings, postings.groupBy("name").count(), "name")
        .groupBy("set_id")
        .agg(ranked.alias("ranked"))
        .selectExpr(
            "set_id", "size(ranked) AS size", "posexplode(ranked) AS (place, entry)"
        )
        .withColumn("rest", F.expr("size - place"))
        .filter(is_similar(remaining, size, remaining) & (F.col("entry.count") > 1))
        .select("entry.name", "set_id", "size", "rest")
    )

    def alias_prefixes(side: str) -> DataFrame:
        return prefixes.toDF("name", f"set_{side}", f"size_{side}", f"rest_{side}")

    def alias_column_sets(side: str) -> DataFrame:
        return column_sets.selectExpr(
            f"set_id AS set_{side}", f"columns AS columns_{side}"
        )

    # The overlap is bounded by the shorter of the two suffixes starting at the first shared column.
    is_candidate = is_similar(
        F.least("rest_a", "rest_b"), F.col("size_a"), F.col("size_b")
    )
    overlap = F.col("shared_columns")
    sizes = (F.size("columns_a"), F.size("columns_b"))
    return (
        tiled_join(alias_prefixes("a"), alias_prefixes("b"), ["name"])
        .filter(F.expr("set_a < set_b") & is_candidate)
        .select("set_a", "set_b")
        .distinct()
        .join(alias_column_sets("a"), "set_a")
        .join(alias_column_sets("b"), "set_b")
        .withColumn(
            "shared_columns", F.size(F.array_intersect("columns_a", "columns_b"))
        )
        .filter(is_similar(overlap, *sizes))
        .select(
            "set_a",
            "set_b",
            overlap,
            (overlap / (sum(sizes) - overlap)).alias("similarity"),
        )
    )
