"""Shared plan helpers for loading feed tables, reading the calendar and resolving store paths."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from civitide import files
from civitide.operators.conform import ConformResult, Feed
from civitide.operators.sensors.heart_rate import HEARTBEATS
from civitide.operators.sensors.weather import OBSERVATIONS
from civitide.operators.social.feed import POSTS
from civitide.operators.transit import calendar, delays
from civitide.operators.transit.feed import FEED_STOPS, PREDICTIONS
from civitide.schemas import CALENDAR_TABLES, NETWORK_TABLES
from civitide.scratch import save_table, scratch_path
from civitide.sinks.feed_table import FeedTable
from civitide.sinks.snapshots import SnapshotStore
from civitide.sources.replay import split_into_batches, stream_table
from civitide.sources.tables import (
    find_imported_schedule,
    read_table,
    read_tables,
    table_path,
)
from civitide.streaming import runner

# Raw source table for each feed.
RAW_TABLE_BY_FEED = {
    PREDICTIONS: "arrival_messages",
    FEED_STOPS: "stop_map",
    POSTS: "posts",
    OBSERVATIONS: "sensor_messages",
    HEARTBEATS: "sensor_messages",
}


def resolve_store_path(spark: SparkSession, store: str | None) -> str:
    """Return ``store`` if set, or a new shared scratch path that lasts until the application exits."""
    return str(store) if store else scratch_path(spark, "store")


def current(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Compute a feed's current table from raw messages, or read the stored table if they are absent."""
    has_messages = files.exists(spark, table_path(data_dir, RAW_TABLE_BY_FEED[feed]))
    if (
        not has_messages
        and (feed_table := FeedTable(spark, data_dir, feed)).table.exists()
    ):
        return feed_table.read()
    return feed.current(read_table(spark, data_dir, RAW_TABLE_BY_FEED[feed]))


def schedule(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read all extracts of the trips, stop times, stops and routes tables."""
    return read_tables(spark, data_dir, "trips", "stop_times", "stops", "routes")


def calendar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines of the latest agency and calendar files."""
    if archive := find_imported_schedule(spark, data_dir):
        return archive.calendar_lines(newest=True)
    return calendar.get_latest_valid_lines(
        read_table(spark, data_dir, "schedule_files")
    )


def read_warehouse_schedule(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all extracts of the eight schedule tables, keyed by warehouse table name."""
    if archive := find_imported_schedule(spark, data_dir):
        lines_df = archive.calendar_lines()
    else:
        lines_df = calendar.parse_lines(read_table(spark, data_dir, "schedule_files"))
    return {
        **{f"raw_{name}": read_table(spark, data_dir, name) for name in NETWORK_TABLES},
        **{
            f"raw_{name}": calendar.select_table_rows(lines_df, name)
            for name in CALENDAR_TABLES
        },
    }


def read_active_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active services for each date."""
    return calendar.get_active_services(calendar_lines(spark, data_dir))


def match_to_latest_schedule(
    spark: SparkSession, data_dir: str, predictions_df: DataFrame, zone: str
) -> DataFrame:
    """Return predictions that match a stop time in the latest schedule, with their scheduled times."""
    offsets_df = delays.get_scheduled_offsets(
        *read_tables(spark, data_dir, "stops", "stop_times")
    )
    feed_stops_df = current(spark, data_dir, FEED_STOPS)
    return delays.match_to_schedule(predictions_df, feed_stops_df, offsets_df, zone)


def decode_sensors(
    spark: SparkSession,
    data_dir: str,
    conform: Callable[..., ConformResult],
    store: str | None,
) -> DataFrame:
    """Parse a topic once into ``decoded``, write rejects to ``quarantine`` and return valid rows."""
    messages_df = read_table(spark, data_dir, "sensor_messages")
    with SnapshotStore(
        spark, resolve_store_path(spark, store)
    ).replace() as snapshot_dir:
        valid_df, rejected_df = conform(
            messages_df, hold=partial(save_table, path=f"{snapshot_dir}/decoded")
        )
        save_table(rejected_df, f"{snapshot_dir}/quarantine")
    return valid_df


def upsert_in_batches(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    range_column: str,
    store: str | None,
    batches: int,
) -> DataFrame:
    """Upsert a feed's raw messages in batches split on ``range_column`` and return the stored table."""
    feed_table = FeedTable(spark, resolve_store_path(spark, store), feed)
    for batch_df in split_into_batches(
        read_table(spark, data_dir, RAW_TABLE_BY_FEED[feed]), range_column, batches
    ):
        feed_table.apply(batch_df)
    feed_table.table.tidy()
    return feed_table.read()


def run_incremental_job(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    job: runner.Job,
    store: str,
    batches: int,
    preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Stream a raw table's unprocessed rows through ``job`` and return the job's stored result."""
    stream_df = preprocess(stream_table(spark, data_dir, table_name, store, batches))
    runner.await_queries([runner.start(stream_df, job, store)])
    try:
        return job.read()
    except FileNotFoundError:
        # An empty source directory triggers no micro-batch, so apply an empty one to create the table.
        job.apply(preprocess(read_table(spark, data_dir, table_name).filter("false")))
        return job.read()


def stream_into_table(
    spark: SparkSession, data_dir: str, feed: Feed, store: str | None, batches: int
) -> DataFrame:
    """Stream a feed's raw messages into its stored table and return the table."""
    store = resolve_store_path(spark, store)
    feed_table = FeedTable(spark, store, feed)
    run_incremental_job(
        spark, data_dir, RAW_TABLE_BY_FEED[feed], feed_table, store, batches
    )
    feed_table.table.tidy()
    return feed_table.read()
