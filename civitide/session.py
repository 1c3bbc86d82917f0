"""Build a tuned Spark session and run Spark actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Performance tuning for large, skewed input. These settings do not affect results.
TUNING_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 has no statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every column expression triples plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative jobs rerun the same plans and exceed the default 100 cache entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # State without a watermark is unbounded, so keep it on disk rather than in executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # The plan description is regenerated after every stage, which is slow in the default mode.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "civitide",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session; ``settings`` override :data:`TUNING_CONFIG`."""
    builder = SparkSession.builder.appName(name).config(
        map={**TUNING_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small ones don't leave executors idle.

    All actions finish before the first failure, if any, is raised. They inherit the caller's job
    group, so cancelling that group also cancels them.
    """
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(action) for action in actions]
    return [future.result() for future in futures]
