"""Helpers for starting and awaiting streaming queries."""

from collections.abc import Iterable
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class Job(Protocol):
    """A job that maintains a stored result. ``name`` uniquely identifies its checkpoint."""

    name: str

    def apply(self, batch: DataFrame, /) -> object:
        """Process one micro-batch. Must be idempotent."""

    def read(self) -> DataFrame:
        """Return the currently stored result."""


def create_checkpointed_writer(
    stream: DataFrame, checkpoint: str, trigger_interval: str | None = None
) -> DataStreamWriter:
    """Create a stream writer that resumes from ``checkpoint``.

    With a ``trigger_interval`` such as ``"30 seconds"``, the query runs until stopped. Otherwise,
    it processes the currently available data in micro-batches and terminates.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )


def start(
    stream: DataFrame, job: Job, root: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Run ``job`` on each micro-batch's new or updated rows, checkpointing under ``root``."""
    writer = create_checkpointed_writer(
        stream, f"{root}/checkpoints/{job.name}", trigger_interval
    ).outputMode("update")
    return writer.foreachBatch(lambda batch, _: job.apply(batch)).start()


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
