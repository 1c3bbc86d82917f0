"""Parse the agency and service calendar files and derive the active services for each date."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitide.functions.text import empty_to_null, csv_fields
from civitide.functions.times import calendar_date
from civitide.operators.fence import with_fenced
from civitide.operators.ranking import latest_per_key
from civitide.schemas import CALENDAR_TABLES, WEEKDAYS

# Required fields per file. A valid line must also have the same field count as the header.
_REQUIRED_FIELDS = {
    "agency": ("agency_id", "agency_name", "agency_timezone"),
    "calendar": ("service_id", *WEEKDAYS, "start_date", "end_date"),
    "calendar_dates": ("service_id", "date", "exception_type"),
}
_DATE_FIELDS = ("start_date", "end_date", "date")

# GTFS exception_type codes.
_ADDED, _REMOVED = 1, 2


def field_text(name: str) -> Column:
    """Look up a raw field by header name in a :func:`parse_lines` row; null if empty."""
    return empty_to_null(
        F.get("fields", F.array_position("header", name).cast("int") - 1)
    )


def has_required_fields(table: str) -> Column:
    """Check that a typed row of ``table`` has valid values in all required fields; never null."""
    is_complete = F.lit(True)
    for name in _REQUIRED_FIELDS[table]:
        is_complete &= _nullify_invalid_codes(name, F.col(name)).isNotNull()
    return is_complete


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse the agency and calendar files into one row per non-empty data line.

    ``files`` has one row per file: ``(file_name, extract_time, content)``. Fields are resolved by
    header name. Output rows have ``line_no``, the raw ``line``, its ``header`` and ``fields``, a
    typed column for every field in the three schemas, and ``is_valid``.
    """
    without_bom = F.regexp_replace("content", "\\A\ufeff", "")
    lines = (
        files.filter(
            F.col("file_name").isin([f"{table}.txt" for table in _REQUIRED_FIELDS])
        )
        .select(
            "file_name", "extract_time", F.split(without_bom, r"\r?\n").alias("lines")
        )
        .withColumn("header", csv_fields(F.get("lines", 0)))
        .select(
            "file_name",
            "extract_time",
            "header",
            F.posexplode("lines").alias("index", "line"),
        )
        .filter("index > 0 AND line <> ''")
        .withColumns({"line_no": F.col("index") + 1, "fields": csv_fields("line")})
        .drop("index")
    )
    field_names = dict.fromkeys(
        name for schema in CALENDAR_TABLES.values() for name in schema.names
    )
    typed_columns = {
        name: _cast_field(name) for name in field_names if name != "extract_time"
    }
    is_complete = F.coalesce(
        *[
            F.when(F.col("file_name") == f"{table}.txt", has_required_fields(table))
            for table in _REQUIRED_FIELDS
        ]
    )
    return with_fenced(lines, typed_columns).withColumn(
        "is_valid", (F.size("fields") == F.size("header")) & is_complete
    )


def build_line_report(lines: DataFrame) -> DataFrame:
    """Project the main fields of every parsed line onto a common schema for the three files."""
    is_agency = F.col("file_name") == "agency.txt"
    return lines.select(
        "file_name",
        "extract_time",
        "line_no",
        F.when(is_agency, F.col("agency_id"))
        .otherwise(F.col("service_id"))
        .alias("record_id"),
        F.concat(*WEEKDAYS).alias("weekdays"),
        "start_date",
        "end_date",
        F.col("date").alias("exception_date"),
        "exception_type",
        "agency_name",
        "agency_timezone",
        "is_valid",
    )


def select_table_rows(
    lines: DataFrame, table: str, *extra_columns: Column | str
) -> DataFrame:
    """Return the valid rows of ``table`` with its schema columns, then ``extra_columns``."""
    table_rows = lines.filter(
        F.col("is_valid") & (F.col("file_name") == f"{table}.txt")
    )
    return table_rows.select(*CALENDAR_TABLES[table].names, *extra_columns)


def get_latest_valid_lines(files: DataFrame) -> DataFrame:
    """Return the valid lines from the latest version of each file."""
    return parse_lines(latest_per_key(files, ["file_name"], ["extract_time"])).filter(
        "is_valid"
    )


def get_agencies(lines: DataFrame) -> DataFrame:
    """Return the agency rows from :func:`get_latest_valid_lines`, with their line numbers."""
    return select_table_rows(lines, "agency", "line_no")


def get_active_services(lines: DataFrame, *group_keys: str) -> DataFrame:
    """Expand :func:`get_latest_valid_lines` into active ``(service_date, service_id)`` pairs.

    A service runs on its weekdays within its date range and on the dates that an exception adds,
    unless an exception removes it. ``is_added`` flags dates that come only from an exception.
    Each combination of ``group_keys`` values is treated as a separate calendar.
    """
    is_weekly = F.col("file_name") == "calendar.txt"
    date_range = F.when(
        F.expr("start_date <= end_date"), F.sequence("start_date", "end_date")
    )
    dates = F.when(is_weekly, date_range).otherwise(F.array("date"))
    weekday_flag = F.get(F.array(*WEEKDAYS), F.weekday("service_date"))
    return (
        lines.filter("file_name <> 'agency.txt'")
        .withColumn("service_date", F.explode(dates))
        .filter(~is_weekly | (weekday_flag == "1"))
        .groupBy(*group_keys, "service_date", "service_id")
        .agg(
            F.bool_and(~is_weekly).alias("is_added"),
            F.bool_or(~is_weekly & (F.col("exception_type") == _REMOVED)).alias(
                "is_removed"
            ),
        )
        .filter("NOT is_removed")
        .drop("is_removed")
    )


def filter_trips_running_on(
    trips: DataFrame, services: DataFrame, day: date
) -> DataFrame:
    """Filter to trips whose service runs on ``day`` according to :func:`get_active_services`."""
    service_ids = services.filter(F.col("service_date") == F.lit(day)).select(
        "service_id"
    )
    return trips.join(service_ids, "service_id", "left_semi")


def _cast_field(name: str) -> Column:
    text = field_text(name)
    if name in _DATE_FIELDS:
        return calendar_date(text)
    value = _nullify_invalid_codes(name, text)
    return value.try_cast("int") if name == "exception_type" else value


def _nullify_invalid_codes(name: str, value: Column) -> Column:
    """Replace invalid values of enum fields with null. Other fields are unchanged."""
    if name in WEEKDAYS:
        return F.when(value.isin("0", "1"), value)
    if name == "exception_type":
        return F.when(value.cast("string").isin(str(_ADDED), str(_REMOVED)), value)
    return value
