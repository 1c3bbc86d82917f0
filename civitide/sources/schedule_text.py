"""Load the eight schedule tables from CSV into typed Parquet."""

import csv
from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from civitide import files
from civitide.functions.times import calendar_date, timestamp_literal
from civitide.operators.fence import fence
from civitide.operators.profiling import profile_tables
from civitide.operators.transit import calendar
from civitide.schemas import (
    CALENDAR_TABLES,
    DATE,
    NETWORK_TABLES,
    SCHEDULE_TABLES,
    TEXT,
    TIMESTAMP,
    record,
)
from civitide.scratch import materialize
from civitide.session import run_concurrently
from civitide.sinks.snapshots import SnapshotStore
from civitide.sources.text_files import Layout, group_by_layout

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXX"

# Tables that a feed may omit; a missing one is read as empty.
_OPTIONAL_TABLES = ("shapes", "calendar", "calendar_dates")

# Header names that some producers misspell.
_COLUMN_ALIASES = {"shape_dist_travele": "shape_dist_traveled"}


class TextTable(NamedTuple):
    """The result of parsing a table from CSV."""

    # All schema columns (null if missing from the files), followed by extra columns as strings.
    rows: DataFrame
    # Malformed lines, as ``file_name`` and ``line``.
    unreadable: DataFrame
    # Column names found in the file headers.
    header_names: list[str]
    # Lazy tables only: reports the ``files`` with malformed lines once ``rows`` is written.
    damaged: Observation | None = None


def read_text_table(
    spark: SparkSession,
    path: str,
    table: str,
    extract_time: datetime | None = None,
    lazy: bool = False,
) -> TextTable:
    """Parse a file or directory once into a schedule table, mapping columns by header name.

    Files without an ``extract_time`` column get the given time, falling back to their modification
    time. A line is rejected if its field count differs from the header's or a value cannot be cast
    to its column's type. Files are split across tasks unless a quoted field contains a line break,
    which makes record boundaries ambiguous.

    Parsed lines are materialized in a scratch table. With ``lazy``, that copy is skipped and
    parsing is deferred until :func:`store_text_tables` writes the table.
    """
    try:
        layouts = group_by_layout(spark, path)
    except AnalysisException as error:
        if table not in _OPTIONAL_TABLES or error.getCondition() != "PATH_NOT_FOUND":
            raise
        layouts = {}
    layouts = layouts or {Layout(",".join(SCHEDULE_TABLES[table].names), False): []}
    headers = {
        layout: [
            _COLUMN_ALIASES.get(name, name)
            for name in next(csv.reader([layout.header]))
        ]
        for layout in layouts
    }
    extract_ts = timestamp_literal(extract_time) if extract_time else F.col("_time")
    layout_dfs = [
        _read_layout(
            spark, paths, headers[layout], table, extract_ts, layout.multi_line
        )
        for layout, paths in layouts.items()
    ]
    lines = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), layout_dfs)
    is_malformed = F.col("_faulty")
    if table in CALENDAR_TABLES:
        is_malformed |= ~calendar.has_required_fields(table)
    malformed_line = F.when(is_malformed, F.col("_line"))
    lines = lines.withColumns({"_faulty": is_malformed, "_line": malformed_line})
    if lazy:
        metrics = Observation()
        parsed = lines.observe(
            metrics, F.expr("collect_set(IF(_faulty, _file, NULL)) AS files")
        )
    else:
        metrics = None
        parsed = lines = materialize(lines)
    return TextTable(
        rows=parsed.filter("NOT _faulty").drop("_file", "_line", "_faulty"),
        unreadable=lines.filter("_faulty").selectExpr(
            "_file AS file_name", "_line AS line"
        ),
        header_names=list(
            dict.fromkeys(n for names in headers.values() for n in names if n)
        ),
        damaged=metrics,
    )


def read_feed(
    spark: SparkSession, feed_dir: str, extract_time: datetime
) -> dict[str, DataFrame]:
    """Read an unpacked feed as one archive extract. Missing files yield empty tables."""
    root = files.escape_glob(str(feed_dir).rstrip("/"))
    extract_ts = timestamp_literal(extract_time)
    patterns = {name: f"{root}/{{{name},{name}.txt}}" for name in SCHEDULE_TABLES}
    paths = {
        name: pattern
        for name, pattern in patterns.items()
        if files.matching(spark, pattern)
    }
    if not paths:
        raise FileNotFoundError(f"{feed_dir} holds none of the schedule's files.")

    calendar_files = [
        spark.read.text([paths[name]] if name in paths else [], wholetext=True).select(
            F.lit(f"{name}.txt").alias("file_name"),
            extract_ts.alias("extract_time"),
            F.col("value").alias("content"),
        )
        for name in CALENDAR_TABLES
    ]
    tables = build_calendar_extracts(reduce(DataFrame.union, calendar_files))
    tables |= {
        name: spark.read.schema(schema).csv([])
        for name, schema in NETWORK_TABLES.items()
    }
    names = [name for name in NETWORK_TABLES if name in paths]
    reads = [
        partial(read_text_table, spark, paths[name], name, extract_time)
        for name in names
    ]
    for name, table in zip(names, run_concurrently(spark, reads)):
        tables[name] = table.rows.withColumn("extract_time", extract_ts)
        malformed_lines = table.unreadable.withColumn("extract_time", extract_ts)
        tables["unreadable_lines"] = tables["unreadable_lines"].unionByName(
            malformed_lines
        )
    return tables


def build_calendar_extracts(calendar_files: DataFrame) -> dict[str, DataFrame]:
    """Build the archive tables from whole-text agency and calendar files."""
    lines = materialize(calendar.parse_lines(calendar_files))
    return {
        **{
            name: calendar.select_table_rows(lines, name, "line_no")
            for name in CALENDAR_TABLES
        },
        "files": calendar_files.select("file_name", "extract_time"),
        "unreadable_lines": lines.filter("NOT is_valid").select(
            "file_name", "line", "extract_time"
        ),
    }


def build_calendar_tables(lines: DataFrame) -> dict[str, TextTable]:
    """Build the agency and calendar tables from the parsed lines of whole-text files."""
    headers = sorted(lines.select("file_name", "header").distinct().collect())
    tables = {}
    for table, schema in CALENDAR_TABLES.items():
        file_name = f"{table}.txt"
        columns = [
            name
            for file, header in headers
            if file == file_name
            for name in header
            if name
        ]
        names = list(dict.fromkeys(columns))
        extra_columns = [
            calendar.field_text(n).alias(n) for n in names if n not in schema.names
        ]
        malformed_lines = lines.filter(
            ~F.col("is_valid") & (F.col("file_name") == file_name)
        )
        tables[table] = TextTable(
            calendar.select_table_rows(lines, table, *extra_columns),
            malformed_lines.select("file_name", "extract_time", "line_no", "line"),
            names,
        )
    return tables


def store_text_tables(
    spark: SparkSession, tables: dict[str, TextTable], store_path: str
) -> dict[str, DataFrame]:
    """Write the tables and ``unreadable_lines`` as a single snapshot under ``store_path``.

    For lazy tables, only files with malformed lines are parsed again to extract those lines.
    """

    def get_malformed_lines(table: TextTable) -> DataFrame:
        if table.damaged is None:
            return table.unreadable
        return table.unreadable.filter(
            F.col("file_name").isin(table.damaged.get["files"])
        )

    def union_malformed_lines() -> dict[str, DataFrame]:
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        return {
            "unreadable_lines": reduce(union, map(get_malformed_lines, tables.values()))
        }

    typed_tables = {name: table.rows for name, table in tables.items()}
    return SnapshotStore(spark, store_path).write(
        typed_tables, then=union_malformed_lines
    )


def load_schedule_text(
    spark: SparkSession,
    root: str,
    store_path: str,
    extract_time: datetime | None = None,
    calendar_files: DataFrame | None = None,
) -> DataFrame:
    """Load the eight tables into ``store_path``, then read back and profile their header columns.

    ``root`` contains a directory named after each table, or a file such as ``stops.txt``. If
    ``calendar_files`` is given, the agency and calendar tables are read from it instead.
    """
    calendar_tables = {}
    if calendar_files is not None:
        calendar_tables = build_calendar_tables(
            materialize(calendar.parse_lines(calendar_files))
        )
    names = [name for name in SCHEDULE_TABLES if name not in calendar_tables]
    reads = [
        partial(
            read_text_table,
            spark,
            f"{root}/{{{n},{n}.txt}}",
            n,
            extract_time,
            lazy=True,
        )
        for n in names
    ]
    tables = dict(zip(names, run_concurrently(spark, reads))) | calendar_tables
    snapshot = store_text_tables(spark, tables, store_path)

    def select_header_columns(name: str) -> DataFrame:
        profiled_columns = {*tables[name].header_names, "extract_time"}
        return snapshot[name].drop(*set(snapshot[name].columns) - profiled_columns)

    return profile_tables({name: select_header_columns(name) for name in tables})


def _read_layout(
    spark: SparkSession,
    paths: list[str],
    header: Sequence[str],
    table: str,
    extract_ts: Column,
    multi_line: bool,
) -> DataFrame:
    """Read files sharing a header into typed columns, plus ``_file``, ``_line`` and ``_faulty``."""
    raw_columns = [f"_{index}" for index in range(len(header))]
    raw_df = spark.read.csv(
        paths,
        record(**dict.fromkeys([*raw_columns, "_misfit"], TEXT)),
        header=True,
        escape='"',
        multiLine=multi_line,
        columnNameOfCorruptRecord="_misfit",
    ).selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.file_modification_time AS _time"
    )
    # Prevent column pruning: the reader only detects a wrong field count if it parses every field.
    raw_df = fence(raw_df, *raw_columns)
    column_types = {field.name: field.dataType for field in SCHEDULE_TABLES[table]}
    column_types |= {name: TEXT for name in header if name and name not in column_types}
    columns = []
    error_conditions = [F.isnotnull("_misfit")]
    for name, data_type in column_types.items():
        value = extract_ts if name == "extract_time" else F.lit(None).cast(data_type)
        if name in header:
            value = text = F.col(raw_columns[header.index(name)])
            if data_type != TEXT:
                value = _cast_text(text, data_type)
                error_conditions.append(text.isNotNull() & value.isNull())
        columns.append(value.alias(name))
    return raw_df.select(
        *columns,
        "_file",
        F.coalesce("_misfit", F.to_csv(F.struct(*raw_columns), {"escape": '"'})).alias(
            "_line"
        ),
        reduce(or_, error_conditions).alias("_faulty"),
    )


def _cast_text(text: Column, data_type: DataType) -> Column:
    if data_type == DATE:
        return calendar_date(text)
    if data_type == TIMESTAMP:
        return F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT))
    return text.try_cast(data_type)
