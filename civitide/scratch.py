"""Intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache
from weakref import WeakKeyDictionary

from pyspark import SparkContext, StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from civitide import files

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@cache
def _create_app_folder(context: SparkContext, shared: str) -> str:
    """Create a per-application directory under ``shared`` that is deleted on application exit."""
    return files.create_temp_dir(
        SparkSession.active(), shared, f"civitide-{context.applicationId}"
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors, valid until the application exits."""
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.gettempdir()
    return files.generate_unique_path(_create_app_folder(context, shared_dir), prefix)


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table on shared storage and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike ``checkpoint()``, it
    also preserves downstream column pruning and gives the planner accurate size statistics for
    choosing broadcast joins.
    """
    path = scratch_path(rows.sparkSession, "step")
    materialized_df = save_table(rows, path)
    _folders[materialized_df] = path
    return materialized_df


def drop_materialized(df: DataFrame) -> None:
    """Delete the files backing a :func:`materialize` result. It must not be read afterwards."""
    files.remove_generated_dir(df.sparkSession, _folders.pop(df))


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on context exit, as streaming applications never end."""
    path = scratch_path(rows.sparkSession, "step")
    try:
        yield save_table(rows, path)
    finally:
        files.remove_generated_dir(rows.sparkSession, path)


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`temporary_table` factory whose tables are all deleted on context exit."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(temporary_table(rows))


@contextmanager
def cached_on_disk(views: Iterable[DataFrame]) -> Iterator[None]:
    """Persist uncached views to disk until context exit. Queries by view name also use the cache."""
    uncached_views = [view for view in views if view.storageLevel == StorageLevel.NONE]
    with ExitStack() as stack:
        for view in uncached_views:
            stack.callback(view.persist(StorageLevel.DISK_ONLY).unpersist)
        yield


def materialize_measured(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get
