"""Readers for the raw layer, which stores one Parquet file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from civitide import files
from civitide.schemas import NETWORK_TABLES, RAW_TABLES
from civitide.sinks.extracts import ExtractStore


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def find_imported_schedule(spark: SparkSession, data_dir: str) -> ExtractStore | None:
    """Return the archive of imported feeds, or None if it is missing or a raw schedule exists."""
    archive = ExtractStore(spark, data_dir)
    use_archive = archive.exists() and not files.exists(
        spark, table_path(data_dir, "trips")
    )
    return archive if use_archive else None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, avoiding a schema inference job.

    If schedule feeds were imported into ``data_dir``, the schedule is read from their archive.
    """
    if name in NETWORK_TABLES and (archive := find_imported_schedule(spark, data_dir)):
        return archive.read(name)
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple raw tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]
