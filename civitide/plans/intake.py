"""Jobs for ingesting data from outside the raw layer and for maintaining a store.

A store containing imported feeds and posts can be passed to the reports as their ``data_dir``.
"""

import json
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitide.defaults import TIMEZONE
from civitide.operators.social.feed import POSTS
from civitide.operators.transit.feed import FEED_STOPS
from civitide.plans import inputs
from civitide.sinks import commits, warehouse
from civitide.sinks.extracts import ExtractStore
from civitide.sinks.feed_table import FeedTable
from civitide.sinks.keyed_table import KeyedTable
from civitide.sinks.snapshots import SnapshotStore
from civitide.sources import json_messages, portals, schedule_text
from civitide.sources.replay import stream_table
from civitide.streaming import runner
from civitide.streaming.warehouse import LIVE_FEEDS, LiveWarehouse, count_view_changes


def import_schedule(
    spark: SparkSession, text_dir: str, extract_time: datetime, store: str
) -> DataFrame:
    """Import an unpacked GTFS feed as a single extract and return the store's row counts.

    Reimporting an extract overwrites it. Other extracts are preserved.
    """
    archive = ExtractStore(spark, store)
    archive.deliver(
        schedule_text.read_feed(spark, text_dir, extract_time), of=extract_time
    )
    return archive.inventory()


def import_posts(spark: SparkSession, json_dir: str, store: str) -> DataFrame:
    """Upsert a directory of JSON posts into a store's post table and return the table.

    Invalid posts are quarantined and malformed lines are written to ``posts_unreadable``.
    Importing a file is idempotent.
    """
    posts_df, malformed_df = json_messages.read_post_archive(spark, json_dir)
    KeyedTable(spark, f"{store}/posts_unreadable", ["file", "value"]).upsert(
        malformed_df
    )
    feed_table = FeedTable(spark, store, POSTS)
    feed_table.apply(posts_df)
    return feed_table.read()


def warehouse_follow(
    spark: SparkSession,
    data_dir: str,
    store: str,
    as_of: datetime | None = None,
    every: str | None = None,
    zone: str = TIMEZONE,
    namespace: str = warehouse.NAMESPACES[0],
) -> DataFrame:
    """Publish the report views, stream predictions and posts into them, and count their rows.

    If ``every`` sets a trigger interval, such as "30 seconds", the streams run until stopped.
    """
    live_warehouse = LiveWarehouse(spark, store, zone, namespace)
    stop_map = {
        warehouse.FEED_TABLE_NAMES[FEED_STOPS]: inputs.current(
            spark, data_dir, FEED_STOPS
        )
    }
    live_warehouse.publish(
        inputs.read_warehouse_schedule(spark, data_dir) | stop_map, as_of
    )
    streams = {name: stream_table(spark, data_dir, name, store) for name in LIVE_FEEDS}
    runner.await_queries(live_warehouse.follow(streams, every))
    return count_view_changes(live_warehouse.reading(), {}).drop("new_rows")


def outdated_folders(
    spark: SparkSession, store: str, keep_hours: float = 6.0
) -> DataFrame:
    """List store directories that were superseded at least ``keep_hours`` ago and can be deleted."""
    expired_paths = commits.outdated_folders(spark, store, keep_hours * 3600)
    return spark.createDataFrame([(path,) for path in expired_paths], "path string")


def harvest_portals(
    spark: SparkSession, portal_list: str, landing: str, connections: int = 8
) -> DataFrame:
    """Harvest the listed portals and return per-portal counts with the ``data_dir`` to load from.

    ``portal_list`` is the path to a JSON array whose entries each have a ``site_name``,
    ``api_url``, ``site_url`` and ``portal_url``.
    """
    portal_configs = [
        portals.Portal(**entry)
        for entry in json.loads(Path(portal_list).read_text("utf-8"))
    ]
    harvest = portals.Harvest(
        spark, portal_configs, landing, portals.http_get, connections=connections
    )
    raw_layer = SnapshotStore(spark, f"{landing}/raw")
    snapshot = raw_layer.write(
        {f"{name}.parquet": df for name, df in harvest.raw_tables().items()}
    )
    unanswered_df = (
        harvest.unanswered()
        .groupBy("site_name")
        .agg(F.expr("count(*) unanswered_calls"))
    )
    return (
        snapshot["portal_packages.parquet"]
        .groupBy("site_name")
        .agg(F.count("*").alias("packages"))
        .join(unanswered_df, "site_name", "full")
        .fillna(0)
        .withColumn("data_dir", F.lit(raw_layer.commits.latest_path()))
    )


JOBS = {
    job.__name__: job
    for job in (
        import_schedule,
        import_posts,
        harvest_portals,
        warehouse_follow,
        outdated_folders,
    )
}
