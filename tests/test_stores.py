"""Test table storage with replayed, out-of-order and failed writes."""

import random
import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from civitide import files
from civitide.operators.transit.feed import PREDICTIONS
from civitide.plans.intake import outdated_folders
from civitide.scratch import materialize, scratch_path, temporary_table
from civitide.sinks.extracts import ExtractStore
from civitide.sinks.feed_table import FeedTable
from civitide.sinks.keyed_table import KeyedTable
from civitide.sinks.snapshots import SnapshotStore
from civitide.sources.replay import split_into_batches
from tests.samples import EXTRACT_TIME, OLD_EXTRACT_TIME, prediction, trip
from tests.support import assert_same_rows, frame, physical_plan, to_sorted_tuples

ROW_SCHEMA = "key int, version int, value string"


def inject_failure(df):
    return df.withColumn("value", F.raise_error("stopped halfway").cast("string"))


def test_upserts_and_compaction_keep_highest_version(spark, tmp_path):
    rng, expected = random.Random(1), {}
    table = KeyedTable(spark, tmp_path, ["key"], ["version"], loose_folders=2)
    for batch in range(7):
        keys = rng.sample(range(600), 600 if batch == 0 else 20)
        rows = [
            (key, rng.randrange(3), f"batch {batch} {rng.random()}") for key in keys
        ]
        table.upsert(frame(spark, ROW_SCHEMA, rows).coalesce(1))
        expected |= {
            row[0]: row for row in rows if row[1] >= expected.get(row[0], row)[1]
        }

    reopened_table = KeyedTable(spark, tmp_path, ["key"], ["version"])
    assert to_sorted_tuples(reopened_table.read()) == sorted(expected.values())
    first_dir = str(min(tmp_path.iterdir()))
    assert table.superseded() and first_dir not in table.superseded()
    assert to_sorted_tuples(spark.read.parquet(table.compact()), "key") == [
        (key,) for key in range(600)
    ]
    assert to_sorted_tuples(reopened_table.read()) == sorted(expected.values())


def test_replaced_rows_stay_deleted_until_reinserted(spark, tmp_path):
    def make_df(start: int, end: int, value: str):
        return spark.range(start, end, numPartitions=1).selectExpr(
            "id AS key", f"'{value}' value"
        )

    table = KeyedTable(spark, tmp_path, ["key"])
    table.upsert(make_df(0, 50_000, "old"))
    table.upsert(make_df(0, 1, "new"), replacing=make_df(0, 3, "any"))
    table.upsert(make_df(2, 2000, "back"))
    for operation, superseded_count in (
        (table.read, 0),
        (table.tidy, 2),
        (table.compact, 4),
    ):
        operation()
        assert len(table.superseded()) == superseded_count
        assert to_sorted_tuples(table.read().filter("key < 3")) == [
            (0, "new"),
            (2, "back"),
        ]


def test_writer_deletes_only_its_own_superseded_directories(spark, tmp_path):
    df = frame(spark, ROW_SCHEMA, [(1, 1, "same")])
    KeyedTable(spark, tmp_path, ["key"]).upsert(df)
    (previous_run_dir,) = tmp_path.iterdir()
    table = KeyedTable(spark, tmp_path, ["key"], loose_folders=2, keep_seconds=0)
    for _ in range(2):
        assert to_sorted_tuples(table.upsert(df)) == [(1, 1, "same")]
    table.compact()
    assert (
        table.superseded() == [str(previous_run_dir)]
        and len(list(tmp_path.iterdir())) == 2
    )
    assert to_sorted_tuples(table.read()) == [(1, 1, "same")]


def test_lookup_by_day_prunes_partitions(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["day", "id"], by_day=True)
    table.upsert(spark.range(40).selectExpr("id div 2 AS day", "id"))
    table.compact()
    matched_df = table.read_keys(spark.range(7, 9).toDF("day"))
    assert re.search(
        r"PartitionFilters: \[day#\d+L IN \(7,8\)", physical_plan(matched_df)
    )
    assert to_sorted_tuples(matched_df, "id") == [(14,), (15,), (16,), (17,)]
    assert table.read_keys(spark.range(5, 1200).toDF("day")).count() == 30


def test_row_moved_to_earlier_day_stays_deleted_from_old_partition(spark, tmp_path):
    def make_df(end: int, day: int, start: int = 0):
        return spark.range(start, end, numPartitions=1).selectExpr(
            "id AS key", f"{day}L AS day"
        )

    table = KeyedTable(spark, tmp_path, ["key"], by_day=True)
    table.upsert(make_df(50_000, day=5))
    table.upsert(make_df(1, day=1), replacing=make_df(1, day=5))
    table.upsert(make_df(3000, day=6, start=1))
    table.tidy()
    assert len(table.superseded()) == 2
    assert to_sorted_tuples(table.read_rivals(make_df(2, day=3))) == [(1, 6)]
    assert to_sorted_tuples(table.read().filter("key = 0")) == [(0, 1)]


def test_lists_superseded_directories_past_retention(spark, tmp_path):
    for _ in range(3):
        SnapshotStore(spark, tmp_path / "boards").write({"board": spark.range(1)})
    superseded_dirs = sorted((tmp_path / "boards").iterdir())[:2]
    actual = to_sorted_tuples(outdated_folders(spark, tmp_path, keep_hours=0))
    assert [Path(urlsplit(path).path) for (path,) in actual] == superseded_dirs
    assert outdated_folders(spark, tmp_path).isEmpty()


def test_filtered_read_excludes_superseded_rows(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], ["version"])
    table.upsert(frame(spark, ROW_SCHEMA, [(1, 2, "no"), (2, 1, "no")]))
    table.upsert(frame(spark, ROW_SCHEMA, [(1, 1, "yes"), (2, 2, "yes")]))
    assert to_sorted_tuples(
        table.read_where(lambda df: df.filter("value = 'yes'")), "key"
    ) == [(2,)]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(frame(spark, ROW_SCHEMA, [(1, 1, "kept")]))
    with pytest.raises(Exception, match="stopped halfway"):
        table.upsert(
            inject_failure(frame(spark, ROW_SCHEMA, [(1, 2, "lost")]).repartition(2))
        )
    assert to_sorted_tuples(table.read()) == [(1, 1, "kept")]
    table.upsert(frame(spark, ROW_SCHEMA, [(1, 3, "next")]))
    assert to_sorted_tuples(table.read()) == [(1, 3, "next")]


def test_snapshot_write_is_atomic(spark, tmp_path):
    snapshots = SnapshotStore(spark, tmp_path)
    old_df, new_df = (
        frame(spark, ROW_SCHEMA, [(1, 1, value)]) for value in ("old", "new")
    )
    snapshots.write({"a": old_df, "b": old_df})
    with pytest.raises(Exception, match="stopped halfway"):
        snapshots.write({"a": new_df, "b": inject_failure(new_df)})
    assert to_sorted_tuples(snapshots.read("a"), "value") == [("old",)]


def test_feed_table_and_quarantine_are_idempotent_and_order_independent(
    spark, tmp_path
):
    messages = [
        prediction(1, published=-10),
        prediction(2, published=-20),
        prediction(3, None),
    ]
    messages += [
        prediction(4, published=-10, vehicle="wins"),
        prediction(5, "n", published=-30),
    ]
    messages_df = frame(spark, "arrival_messages", messages)
    batches = split_into_batches(messages_df, "received_at", 3)
    assert len(batches) == 3 and sum(batch.count() for batch in batches) == len(
        messages
    )

    table = FeedTable(spark, tmp_path, PREDICTIONS)
    for batch in [*reversed(batches), batches[0]]:
        table.apply(batch)
    assert to_sorted_tuples(table.read(), "message_id", "vehicle") == [
        ("m", "wins"),
        ("n", "v"),
    ]
    reasons = [{"field": "message_id", "problem": "missing"}]
    assert to_sorted_tuples(table.quarantine.read(), "seq_no", "problems") == [
        (3, reasons)
    ]


def test_batch_overwrites_only_matching_extracts(spark, tmp_path):
    old_trip = trip("old", extract_time=OLD_EXTRACT_TIME)
    undated_trip = trip("undated", extract_time=None)
    corrected_trips = [trip("b", trip_headsign=""), trip("b", trip_headsign="")]
    archive = ExtractStore(spark, tmp_path)
    for batch in (
        [old_trip, old_trip, undated_trip, trip("a")],
        corrected_trips,
        corrected_trips,
    ):
        archive.deliver({"trips": frame(spark, "trips", batch)})

    assert archive.extract_times("trips") == [OLD_EXTRACT_TIME, EXTRACT_TIME]
    assert_same_rows(
        archive.read("trips"),
        frame(spark, "trips", [old_trip, old_trip, undated_trip, *corrected_trips]),
    )
    assert to_sorted_tuples(
        archive.read_extract("trips", OLD_EXTRACT_TIME), "trip_id"
    ) == [("old",), ("old",)]
    assert to_sorted_tuples(archive.read_extract("trips", None), "trip_id") == [
        ("undated",)
    ]
    assert to_sorted_tuples(archive.read_newest("trips"), "trip_id") == [("b",)]
    assert archive.read_newest("stops").isEmpty()


def test_materialize_writes_to_checkpoint_directory(spark):
    (file_uri,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert file_uri.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_temporary_table_is_deleted_on_context_exit(spark):
    with temporary_table(spark.range(1, numPartitions=1)) as df:
        (file_uri,) = df.inputFiles()
        assert to_sorted_tuples(df) == [(0,)]
    assert not Path(urlsplit(file_uri).path).parent.exists()


def test_refuses_to_delete_unmanaged_directory(spark, tmp_path):
    with pytest.raises(PermissionError):
        files.remove_generated_dir(spark, str(tmp_path))
    assert tmp_path.exists()


def test_scratch_path_requires_checkpoint_directory_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "step")
