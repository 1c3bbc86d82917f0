"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timezone
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civitide.plans.definitions import expand_dependencies
from civitide.schemas import RAW_TABLES
from civitide.sources.tables import table_path


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def great_circle_metres(start: Sequence[float], end: Sequence[float]) -> float:
    """Compute the great-circle distance between two (lat, lon) points from their chord length."""

    def to_unit_vector(point: Sequence[float]) -> tuple[float, ...]:
        lat, lon = map(math.radians, point)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_000
        * math.asin(min(math.dist(to_unit_vector(start), to_unit_vector(end)) / 2, 1))
    )


def frame(spark: SparkSession, schema: str | StructType, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Missing keys become nulls."""
    if isinstance(schema, str):
        schema = RAW_TABLES.get(schema) or StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def write_raw_layer(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write a raw layer with the given rows. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in RAW_TABLES.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(table, table_path(folder, name))
    return str(folder)


def records(rows: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return rows.toArrow().to_pylist()


def to_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    row_tuples = [
        tuple(row.values()) for row in records(rows.selectExpr(*columns or ["*"]))
    ]
    return sorted(row_tuples, key=_sort_key)


def physical_plan(rows: DataFrame) -> str:
    """Return the plan as text. After an action on ``rows`` itself, this is the executed plan."""
    # ``explain`` prints to stdout, and capturing stdout is not thread-safe.
    sql_utils = rows.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(rows._jdf.queryExecution(), "formatted")


def track_rows_read(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track rows read from files per stage in a ``with`` block. The list is populated on exit."""
    return _track_stage_metric(spark, "inputRecords")


def track_rows_shuffled(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track shuffle rows written per stage, in the same way as :func:`track_rows_read`."""
    return _track_stage_metric(spark, "shuffleWriteRecords")


@contextmanager
def _track_stage_metric(spark: SparkSession, measure: str) -> Iterator[list[int]]:
    sc = spark.sparkContext
    job_tag = uuid4().hex
    counts = []
    sc.addJobTag(job_tag)
    try:
        yield counts
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty(600_000)
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    tracked_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    counts += [
        getattr(jvm_sc.statusStore().lastStageAttempt(stage_id), measure)()
        for stage_id in tracked_stage_ids
    ]


def run_duckdb_query(data_dir: str, statement: str) -> list[dict]:
    """Run a self-contained SQL statement against a raw layer in DuckDB."""
    with duckdb.connect() as conn:
        for name in RAW_TABLES:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(name)
        return conn.sql(statement).to_arrow_table().to_pylist()


def query(data_dir: str, dependencies: str, statement: str) -> list[dict]:
    """Run a DuckDB statement that references the SQL definitions named in ``dependencies``."""
    return run_duckdb_query(
        data_dir, expand_dependencies(f"-- uses: {dependencies}\n{statement}\n")
    )


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows match, including duplicates, ignoring order and floating-point error."""
    actual, expected = (
        sorted(records(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(value):
    if isinstance(value, dict):
        value = [value[name] for name in sorted(value)]
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        # The arbitrary offset keeps common values such as 0.125 away from rounding boundaries.
        return (1, round(value + 1.234567e-6, 5))
    return (0, 0) if value is None else (1, value)


def _is_close(found, wanted) -> bool:
    if found == wanted:
        return True
    if isinstance(found, dict) and isinstance(wanted, dict):
        return found.keys() == wanted.keys() and all(
            _is_close(found[k], wanted[k]) for k in found
        )
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    both_floats = isinstance(found, float) and isinstance(wanted, float)
    return both_floats and math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
