"""Plans for loading the schedule and the live feed into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from civitide.defaults import NUM_BATCHES, TIMEZONE
from civitide.operators.transit import calendar
from civitide.operators.transit.feed import FEED_STOPS, PREDICTIONS
from civitide.operators.transit.history import compute_effective_service
from civitide.plans import inputs
from civitide.schemas import NETWORK_TABLES
from civitide.scratch import materialize
from civitide.sinks.extracts import ExtractStore
from civitide.sources.schedule_text import (
    build_calendar_extracts,
    build_calendar_tables,
    store_text_tables,
)
from civitide.sources.tables import find_imported_schedule, read_table


def calendar_files_load(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write valid agency and calendar lines to typed tables and return a per-line load report."""
    lines_df = materialize(
        calendar.parse_lines(read_table(spark, data_dir, "schedule_files"))
    )
    store_text_tables(
        spark, build_calendar_tables(lines_df), inputs.resolve_store_path(spark, store)
    )
    return calendar.build_line_report(lines_df)


def schedule_archive(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Archive all schedule extracts and return the archived row counts for each."""
    return _load_archive(spark, data_dir, store).inventory()


def schedule_in_force(
    spark: SparkSession, data_dir: str, zone: str = TIMEZONE, store: str | None = None
) -> DataFrame:
    """Archive all extracts and compute the scheduled service in effect on each date."""
    archive = _load_archive(spark, data_dir, store)
    network_tables = map(archive.read, ("trips", "stop_times", "routes"))
    return compute_effective_service(
        archive.read("files"), archive.calendar_lines(), *network_tables, zone
    )


def arrival_table_upsert(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Upsert the most recently published valid version of each prediction into the stored table."""
    return inputs.upsert_in_batches(
        spark, data_dir, PREDICTIONS, "received_at", store, batches
    )


def stop_map_upsert(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Upsert the mappings from feed stop tags to stop codes into the stored table."""
    return inputs.upsert_in_batches(
        spark, data_dir, FEED_STOPS, "seq_no", store, batches
    )


def _load_archive(
    spark: SparkSession, data_dir: str, store: str | None
) -> ExtractStore:
    """Return the imported schedule archive, or load raw extracts into ``store`` if there is none."""
    if imported_archive := find_imported_schedule(spark, data_dir):
        return imported_archive
    archive = ExtractStore(spark, inputs.resolve_store_path(spark, store))
    network_tables = {
        name: read_table(spark, data_dir, name) for name in NETWORK_TABLES
    }
    archive.deliver(
        network_tables
        | build_calendar_extracts(read_table(spark, data_dir, "schedule_files"))
    )
    return archive
