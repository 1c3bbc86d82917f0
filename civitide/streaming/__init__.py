"""Structured Streaming jobs that incrementally update stored tables.

Each job takes a streaming DataFrame with its raw table's schema, read from files or a broker. Its
``apply`` method processes one micro-batch and is idempotent, so the job has exactly-once semantics
even when Spark replays a batch after a restart.

Messages can arrive days late and must still be processed, so most jobs cannot use a watermark.
Without one, executor state would grow unbounded. These jobs instead keep their history in keyed
Parquet tables partitioned by day, and read and recompute only the partitions a batch affects.
"""
