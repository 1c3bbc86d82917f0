"""End-to-end tests from file and stream ingestion to reports. Feeds and posts are synthetic."""

import json
from datetime import date

from civitide.cli import build_parser
from civitide.operators.social.feed import POSTS
from civitide.operators.transit.feed import FEED_STOPS
from civitide.plans import inputs
from civitide.schemas import WIRE_POST
from civitide.sinks.extracts import ExtractStore
from civitide.sinks.feed_table import FeedTable
from civitide.sinks.warehouse import FEED_TABLE_NAMES
from civitide.sources.replay import deliver, stream_table
from civitide.sources.tables import table_path
from civitide.streaming import runner
from civitide.streaming.warehouse import LiveWarehouse
from tests import samples
from tests.samples import (
    CALENDAR_HEADER,
    EXTRACT_TIME,
    OLD_EXTRACT_TIME,
    at,
    post,
    prediction,
)
from tests.support import frame, to_sorted_tuples, utc, write_raw_layer


def run_command(spark, *words):
    arguments = vars(build_parser().parse_args([str(arg) for arg in words]))
    del arguments["output"], arguments["show"]
    return arguments.pop("job")(spark, **arguments)


def test_schedule_reports_read_imported_feeds(spark, tmp_path):
    def write_gtfs_feed(name: str, *departures: str):
        files = {
            "calendar": f"{CALENDAR_HEADER}\n1,1,1,1,1,1,1,1,20240106,20240116\nshort,line",
            "routes": "route_short_name,route_id\n7,r",
            "stops": 'stop_id,stop_code,stop_name\ns,100,"North\nGate"',
            "trips": "\n".join(
                ["trip_id,route_id,service_id", *(f"{t},r,1" for t in departures)]
            ),
            "stop_times": "\n".join(
                ["trip_id,stop_id,departure_time", *(f"{t},s,{t}" for t in departures)]
            ),
        }
        (tmp_path / name).mkdir()
        for table, content in files.items():
            (tmp_path / name / f"{table}.txt").write_text(content)
        return tmp_path / name

    store_dir = tmp_path / "store"
    old_extract = (write_gtfs_feed("old", "00:40:00"), OLD_EXTRACT_TIME)
    for feed_dir, extract_time in (
        old_extract,
        (write_gtfs_feed("new", "24:45:00", "05:00:00"), EXTRACT_TIME),
        old_extract,
    ):
        run_command(
            spark, "import_schedule", feed_dir, extract_time.isoformat(), store_dir
        )

    departures_df = run_command(spark, "next_departures_by_calendar", store_dir)
    assert to_sorted_tuples(departures_df, "trip_id", "scheduled_at") == [
        ("24:45:00", utc("2024-01-16 05:45"))
    ]
    schedule_df = run_command(spark, "schedule_in_force", store_dir)
    assert to_sorted_tuples(
        schedule_df, "service_date", "extract_time", "trips", "calls"
    )[:2] == [
        (date(2024, 1, 6), OLD_EXTRACT_TIME, 1, 1),
        (date(2024, 1, 7), EXTRACT_TIME, 2, 2),
    ]
    extract_store = ExtractStore(spark, store_dir)
    assert (
        to_sorted_tuples(extract_store.read("stops"), "stop_name")
        == [("North\nGate",)] * 2
    )
    assert (
        to_sorted_tuples(extract_store.read("unreadable_lines"), "line")
        == [("short,line",)] * 2
    )


def test_post_report_merges_imported_and_live_posts(spark, tmp_path):
    def serialize_post(row: dict, *extra_fields: str) -> str:
        return json.dumps(
            {name: row.get(name) for name in [*WIRE_POST.names, *extra_fields]}
        )

    live_posts = [post(1, "both", full_text="whole"), post(2, "edited", text="before")]
    lines = [
        serialize_post(live_posts[0], "seq_no"),
        serialize_post(post(0, "edited", 5, text="after")),
    ]
    lines += [
        serialize_post(post(0, "archived")),
        serialize_post(post(0, "invalid", lang=None)),
        '{"id": "cut',
    ]
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive" / "posts.json").write_text("\n".join(lines))

    posts_table = FeedTable(spark, tmp_path / "store", POSTS)
    posts_table.apply(frame(spark, "posts", live_posts))
    for _ in range(2):
        run_command(spark, "import_posts", tmp_path / "archive", tmp_path / "store")
    report_df = run_command(spark, "post_report", tmp_path / "store")
    content_by_id = dict(to_sorted_tuples(report_df, "id", "content"))
    assert content_by_id == {"archived": "x", "both": "whole", "edited": "after"}
    assert to_sorted_tuples(posts_table.quarantine.read(), "id") == [("invalid",)]


def test_streamed_prediction_appears_in_published_delay_view(spark, tmp_path):
    raw_dir = write_raw_layer(
        tmp_path / "raw",
        trips=[samples.trip()],
        stop_times=[samples.stop_time(time="12:30:00")],
        stops=[samples.stop()],
        routes=[samples.route()],
        stop_map=[samples.feed_stop()],
    )
    warehouse = LiveWarehouse(spark, tmp_path / "store", namespace="live")
    stop_map = {
        FEED_TABLE_NAMES[FEED_STOPS]: inputs.current(spark, raw_dir, FEED_STOPS)
    }
    warehouse.publish(
        inputs.read_warehouse_schedule(spark, raw_dir) | stop_map, as_of=at(0)
    )

    def read_wait_minutes() -> list:
        return to_sorted_tuples(
            spark.table("live.reporting_current_arrival_delay"), "arriving_in_minutes"
        )

    assert read_wait_minutes() == []
    messages = [prediction(1, "a", arrives=300), prediction(2, "b", arrives=900)]
    deliver(
        frame(spark, "arrival_messages", messages),
        table_path(tmp_path, "arrival_messages"),
        1,
    )
    stream_df = stream_table(spark, tmp_path, "arrival_messages", tmp_path)
    runner.await_queries(warehouse.follow({"arrival_messages": stream_df}))
    assert read_wait_minutes() == [(5,)]
    warehouse.set_clock(at(360))
    assert read_wait_minutes() == [(9,)]
