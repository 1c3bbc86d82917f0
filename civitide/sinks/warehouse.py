"""Publish the raw tables and report views to the Spark catalog for SQL users."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from civitide import files
from civitide.operators.social.feed import POSTS
from civitide.operators.transit.feed import FEED_STOPS, PREDICTIONS
from civitide.sinks.report_views import as_of_sql, quoted, build_report_view_queries
from civitide.sinks.snapshots import SnapshotStore

# Objects are published to the first namespace; the others are for analysts' own tables.
NAMESPACES = ("operations", "transportation", "exploration")

# Catalog name of each feed's keyed table.
FEED_TABLE_NAMES = {
    PREDICTIONS: "raw_next_vehicle_arrival",
    POSTS: "raw_tweets",
    FEED_STOPS: "raw_next_vehicle_arrival_stops",
}


def publish(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    root: str,
    as_of: datetime | None,
    zone: str,
    namespace: str = NAMESPACES[0],
) -> DataFrame:
    """Write ``tables`` under ``root``, register them, and create the report views over them.

    Republishing writes a new snapshot before updating the table locations, so readers never see
    a partially written table. Returns the name, type and row count of each published object.
    Catalog entries outlive the session only if it uses a persistent metastore.
    """
    register_tables(spark, tables, root, namespace)
    view_queries = build_report_view_queries(namespace, as_of_sql(as_of), zone)
    define_views(spark, view_queries, namespace)

    object_types = dict.fromkeys(tables, "table") | dict.fromkeys(view_queries, "view")
    row_count_dfs = [
        spark.table(f"{namespace}.{name}").selectExpr(
            f"'{name}' AS object_name",
            f"'{object_type}' AS kind",
            "count(*) AS row_count",
        )
        for name, object_type in object_types.items()
    ]
    return reduce(DataFrame.unionByName, row_count_dfs)


def register_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], root: str, namespace: str
) -> None:
    """Write a new snapshot of ``tables`` under ``root`` and point their catalog entries at it."""
    root = files.qualify_path(spark, str(root))
    for name in dict.fromkeys([namespace, *NAMESPACES]):
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION {quoted(f'{root}/{name}.db')}"
        )

    snapshots = SnapshotStore(spark, f"{root}/raw")
    for name, saved_df in snapshots.write(tables).items():
        table = f"{namespace}.{name}"
        path = snapshots.path(name)
        if _get_table_type(spark, table) == "VIEW":
            spark.sql(f"DROP VIEW {table}")
        if _get_table_type(spark, table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION {quoted(path)}")
        else:
            spark.catalog.createTable(table, path, "parquet", saved_df.schema)


def define_views(
    spark: SparkSession, queries: Mapping[str, str], namespace: str
) -> None:
    """Create or alter views, dropping any external table of the same name but keeping its files."""
    for name, query in queries.items():
        view = f"{namespace}.{name}"
        table_type = _get_table_type(spark, view)
        if table_type == "EXTERNAL":
            spark.sql(f"DROP TABLE {view}")
        # ALTER VIEW is a single catalog operation; CREATE OR REPLACE briefly drops the view.
        spark.sql(
            f"{'ALTER' if table_type == 'VIEW' else 'CREATE'} VIEW {view} AS {query}"
        )


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    return (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )
