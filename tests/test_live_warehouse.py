"""Tests for the reporting views over the live warehouse tables."""

import re

import pytest
from pyspark.sql import DataFrame

from civitide.operators.transit.feed import FEED_STOPS
from civitide.plans import inputs
from civitide.sinks.keyed_table import KeyedTable
from civitide.sinks.warehouse import FEED_TABLE_NAMES, define_views
from civitide.streaming.warehouse import LiveWarehouse, count_view_changes
from tests.samples import at, stop_time, feed_stop, prediction, route, stop, trip
from tests.support import (
    frame,
    physical_plan,
    track_rows_read,
    track_rows_shuffled,
    to_sorted_tuples,
    write_raw_layer,
)


def test_live_board_does_not_shuffle_prediction_history(spark, tmp_path):
    raw_dir = write_raw_layer(tmp_path / "layer", stop_map=[feed_stop()])
    stop_map = {
        FEED_TABLE_NAMES[FEED_STOPS]: inputs.current(spark, raw_dir, FEED_STOPS)
    }
    warehouse = LiveWarehouse(spark, tmp_path / "store", namespace="long_history")
    warehouse.publish(inputs.read_warehouse_schedule(spark, raw_dir) | stop_map, at(0))

    def read_next_arrivals() -> list[tuple]:
        board_df = spark.table("long_history.reporting_next_predicted_arrivals")
        return to_sorted_tuples(board_df, "arriving_on_epoch_time")

    history = [
        prediction(n, str(n), arrives=-n, published=-n - 60) for n in range(10, 2000)
    ]
    first_batch = [
        *history,
        prediction(1, "came early", -5, -10),
        prediction(2, "next", 600),
    ]
    for batch in (first_batch, [prediction(3, "came early", 300, -900)]):
        warehouse.feeds["arrival_messages"].apply(
            frame(spark, "arrival_messages", batch)
        )
    with track_rows_shuffled(spark) as shuffle_counts:
        assert read_next_arrivals() == [(at(600),)]
    assert 0 < sum(shuffle_counts) < 50

    warehouse.set_clock(at(-100))
    assert read_next_arrivals() == [(at(-100),)]


def test_subsequent_snapshot_scans_stop_times_once_and_detects_all_changes(
    spark, tmp_path
):
    stop_times = [stop_time(time="12:05:00", stop_sequence=n) for n in range(1000)] + [
        stop_time("added")
    ]
    schedule_tables = {
        "stop_times": stop_times,
        "trips": [trip()],
        "stops": [stop()],
        "routes": [route()],
    }
    raw_dir = write_raw_layer(
        tmp_path / "layer", stop_map=[feed_stop()], **schedule_tables
    )
    stop_map = {
        FEED_TABLE_NAMES[FEED_STOPS]: inputs.current(spark, raw_dir, FEED_STOPS)
    }
    warehouse = LiveWarehouse(spark, tmp_path / "store", namespace="read_again")
    warehouse.publish(inputs.read_warehouse_schedule(spark, raw_dir) | stop_map, at(0))
    first_snapshot = warehouse.reading()

    warehouse.feeds["arrival_messages"].apply(
        frame(spark, "arrival_messages", [prediction(1)])
    )
    with track_rows_read(spark) as read_counts:
        second_snapshot = warehouse.reading()
    assert len(stop_times) <= sum(read_counts) < 2 * len(stop_times)
    assert not spark.catalog.isCached("read_again.reporting_next_scheduled_arrivals")
    assert {
        ("reporting_current_arrival_delay", 1, 1),
        ("reporting_route_stop_profile", 1, 0),
        ("reporting_route_trip_profile", 1, 0),
    } <= set(to_sorted_tuples(count_view_changes(second_snapshot, first_snapshot)))

    frame(spark, "trips", [trip("added")]).write.insertInto("read_again.raw_trips")
    view = "reporting_route_stop_profile"
    define_views(
        spark,
        {view: f"{warehouse.views[view]} WHERE stop_code = 'other'"},
        "read_again",
    )
    assert {
        ("reporting_current_arrival_delay", 1, 1),
        ("reporting_route_stop_profile", 0, 0),
        ("reporting_route_trip_profile", 2, 1),
    } <= set(to_sorted_tuples(count_view_changes(warehouse.reading(), second_snapshot)))


def test_count_view_changes_skips_row_comparison_for_new_or_reused_snapshots(spark):
    def make_snapshot(*rows: tuple) -> DataFrame:
        return frame(spark, "id string, text string", rows)

    edge_cases_df = make_snapshot(
        (None, None), (None, None), ("a", None), (None, "a"), ("a", "")
    )
    current = {
        "changed": edge_cases_df,
        "emptied": make_snapshot(),
        "empty": make_snapshot(),
        "first": edge_cases_df,
        "kept": edge_cases_df,
    }
    previous = {
        "changed": make_snapshot((None, None), ("a", None)),
        "emptied": edge_cases_df,
        "kept": edge_cases_df,
    }
    assert to_sorted_tuples(count_view_changes(current, previous)) == [
        ("changed", 5, 2),
        ("emptied", 0, 0),
        ("empty", 0, 0),
        ("first", 5, 5),
        ("kept", 5, 0),
    ]
    snapshot_df = spark.range(3)
    changes_df = count_view_changes(
        {"first": snapshot_df, "kept": snapshot_df}, {"kept": snapshot_df}
    )
    assert "sha2" not in physical_plan(changes_df)


@pytest.mark.parametrize("by_day", [False, True])
def test_view_combines_unpartitioned_scans_and_keeps_latest_write(
    spark, tmp_path, by_day
):
    table = KeyedTable(
        spark, f"{tmp_path}/a table-1", ["key"], by_day=by_day, loose_folders=20
    )
    schema = "key string, batch int, day int"
    for batch in range(11):
        table.upsert(
            frame(spark, schema, [(key, batch, 0) for key in (None, "", "a", "a", "b")])
        )
    table.upsert(
        frame(spark, schema, []), replacing=frame(spark, schema, [("b", 0, 0)])
    )

    actual = to_sorted_tuples(spark.sql(table.as_sql()), "key", "batch")
    assert actual == [(None, 10), ("", 10), ("a", 10)]
    stale_df = spark.sql(table.as_sql(where="batch < 10"))
    scans = re.findall(r"^\(\d+\) Scan parquet", physical_plan(stale_df), re.MULTILINE)
    assert by_day or len(scans) == 2
    assert to_sorted_tuples(stale_df) == []
