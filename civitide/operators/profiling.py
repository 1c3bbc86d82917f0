"""Column-level profiling of loaded tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts for every column of every table.

    All tables are unpivoted and aggregated together, so each is read only once.
    """
    unpivoted = reduce(
        DataFrame.unionByName, [_unpivot_table(*entry) for entry in tables.items()]
    )
    return (
        unpivoted.groupBy("table_name", "column_name", "value")
        .agg(F.sum("times").alias("times"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("times").alias("row_count"),
            F.expr("sum(IF(value IS NULL, times, 0))").alias("null_count"),
            F.count("value").alias("distinct_count"),
        )
    )


def _unpivot_table(table_name: str, table: DataFrame) -> DataFrame:
    column_names = F.lit(table.columns)
    renamed = table.toDF(*[f"_{index}" for index in range(len(table.columns))])
    values = F.array(
        *[_to_canonical_string(name, dtype) for name, dtype in renamed.dtypes]
    )
    unpivoted = renamed.select(F.posexplode(values).alias("index", "value")).select(
        F.get(column_names, "index").alias("column_name"),
        "value",
        F.lit(1).alias("times"),
    )
    # Add a zero-count placeholder per column so that empty tables still appear in the profile.
    placeholders = table.sparkSession.range(1, numPartitions=1).select(
        F.explode(column_names), F.lit(None), F.lit(0)
    )
    return unpivoted.union(placeholders).withColumn("table_name", F.lit(table_name))


def _to_canonical_string(name: str, dtype: str) -> Column:
    """Cast to strings that match exactly when the values do, despite time zones or signed zeros."""
    if dtype == "timestamp":
        return F.unix_micros(name).cast("string")
    return (F.col(name) + 0.0 if dtype in ("float", "double") else F.col(name)).cast(
        "string"
    )
