"""Test the schedule text and JSON readers. The posts and malformed lines are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from civitide.schemas import FEED_STOP, POST, WIRE_POST
from civitide.sinks.snapshots import SnapshotStore
from civitide.sources.json_messages import decode, read_post_files
from civitide.sources.schedule_text import load_schedule_text, read_text_table
from civitide.sources.text_files import group_by_layout
from tests.samples import CALENDAR_HEADER, EXTRACT_TIME, at, post
from tests.support import frame, records, track_rows_read, to_sorted_tuples, utc


def test_maps_columns_using_each_file_header(spark, tmp_path):
    (tmp_path / "first [1].txt").write_text(
        "\ufeffstop_lat,stop_id,stop_name\r\n"
        '43.5,1," Café, ""Nord"" "\r\n,2,""\r\nnorth,3,x\r\n4\r\n',
        newline="",
    )
    (tmp_path / "second.txt").write_text(
        "stop_id,platform_code,extract_time\n5,B,2023-11-26T01:15:00.250-0500\n6,B,,too many\n"
    )
    table = read_text_table(spark, str(tmp_path), "stops", EXTRACT_TIME)

    columns = ("stop_id", "stop_name", "stop_lat", "platform_code", "extract_time")
    assert sorted(
        tuple(row[name] for name in columns) for row in records(table.rows)
    ) == [
        ("1", ' Café, "Nord" ', Decimal("43.5"), None, EXTRACT_TIME),
        ("2", None, None, None, EXTRACT_TIME),
        ("5", None, None, "B", utc("2023-11-26 06:15:00.250")),
    ]
    assert to_sorted_tuples(table.unreadable, "line") == [
        ("4",),
        ("6,B,,too many",),
        ("north,3,x",),
    ]
    assert table.rows.count() == 3


def test_only_optional_tables_may_be_missing(spark, tmp_path):
    missing_path = str(tmp_path / "absent.txt")
    assert to_sorted_tuples(read_text_table(spark, missing_path, "shapes").rows) == []
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_text_table(spark, missing_path, "stops")


def test_loads_unpacked_feed_into_typed_tables(spark, tmp_path):
    files = {
        "agency": "agency_id,agency_name,agency_timezone\nA,Quay Lines,America/Toronto",
        "calendar": f"{CALENDAR_HEADER}\n1,1,1,1,1,1,0,0,20240108,2024-01-21\n2,y,,,,,,,,",
        "calendar_dates": "service_id,date,exception_type\n1,20240115,2\n4,2024-01-15,1",
        "routes": "route_id\nr\nr",
        "shapes": "shape_id,shape_dist_travele\nline,0.5",
        "stop_times": "trip_id,stop_headsign\nt,",
        "stops": "stop_id",
        "trips": "",
    }
    for name, content in files.items():
        (tmp_path / f"{name}.txt").write_text(content)
    store_dir = tmp_path / "store"
    profile = to_sorted_tuples(load_schedule_text(spark, tmp_path, store_dir))

    assert {
        ("calendar", "end_date", 1, 0, 1),
        ("calendar_dates", "date", 2, 0, 1),
        ("routes", "extract_time", 2, 0, 1),
        ("shapes", "shape_dist_traveled", 1, 0, 1),
        ("stop_times", "stop_headsign", 1, 1, 0),
        ("stops", "stop_id", 0, 0, 0),
    } <= set(profile)
    store = SnapshotStore(spark, store_dir)
    assert to_sorted_tuples(store.read("calendar"), "start_date") == [
        (date(2024, 1, 8),)
    ]
    assert store.read("unreadable_lines").count() == 1


def write_feed(feed_dir, files: dict[str, str]) -> None:
    """Write the given files, plus an empty placeholder file for each required GTFS table."""
    for table in ("agency", "routes", "stop_times", "stops", "trips"):
        (feed_dir / table).mkdir()
        (feed_dir / table / "empty.txt").touch()
    for name, content in files.items():
        (feed_dir / name).write_text(content)


def test_load_reparses_only_files_with_malformed_lines(spark, tmp_path):
    valid_csv = "stop_id,stop_lat\n" + "1,43.5\n" * 1000
    write_feed(
        tmp_path,
        {"stops/a.txt": valid_csv, "stops/b.txt": "stop_id,stop_lat\n2,north\n3,1"},
    )
    with track_rows_read(spark) as read_counts:
        load_schedule_text(spark, tmp_path, tmp_path / "store")
    # Expect two scans: one to detect headers and quoted line breaks, and one to parse.
    assert 2000 <= sum(read_counts) < 2100
    store = SnapshotStore(spark, tmp_path / "store")
    assert store.read("stops").count() == 1001
    assert to_sorted_tuples(store.read("unreadable_lines"), "line") == [("2,north",)]


def test_every_edge_case_line_is_loaded_or_quarantined(spark, tmp_path):
    files = {
        "routes/only text.txt": "route_id,route_desc\nr,\nr,\n,\nshort\nshort\na,b,long",
        "stops/50% [x]+y.txt": 'stop_id,stop_lat\n,1\n"",north',
        "stops/broken.txt": 'stop_lat,stop_id\n2,"a\nb"\nsouth,"c\nd"',
        "stop_times/all bad.txt": "trip_id,stop_sequence\nt,first",
    }
    write_feed(tmp_path, files)
    load_schedule_text(spark, tmp_path, tmp_path / "store")

    store = SnapshotStore(spark, tmp_path / "store")
    assert to_sorted_tuples(store.read("routes"), "route_id") == [
        (None,),
        ("r",),
        ("r",),
    ]
    assert to_sorted_tuples(store.read("stops"), "stop_id", "stop_lat") == [
        (None, 1),
        ("a\nb", 2),
    ]
    assert (
        to_sorted_tuples(store.read("stop_times"))
        == to_sorted_tuples(store.read("trips"))
        == []
    )
    malformed_lines = [
        ",north",
        "a,b,long",
        "short",
        "short",
        'south,"c\nd"',
        "t,first",
    ]
    assert to_sorted_tuples(store.read("unreadable_lines"), "line") == [
        (line,) for line in malformed_lines
    ]


def test_reads_posts_from_json_lines_and_multiline_json(spark, tmp_path):
    def make_payload(post_id: str, **fields) -> dict:
        return {
            k: v for k, v in post(0, post_id, **fields).items() if k in WIRE_POST.names
        }

    special_text = 'line\nbreak\r "quote" \\ 🚋 \u2028'
    large_id = 2**53 + 1
    payloads = [
        make_payload("1", text=special_text, in_reply_to_user_id=large_id),
        make_payload("2", timestamp_ms="soon"),
        {},
    ]
    lines = [json.dumps(payload, ensure_ascii=False) for payload in payloads] + [
        "",
        '{"id": "cut',
    ]
    (tmp_path / "lines.json").write_text("\n".join(lines))
    (tmp_path / "single.json").write_text(
        json.dumps(make_payload("3", text=""), indent=2)
    )

    posts_df, malformed_df = read_post_files(spark, tmp_path)
    assert posts_df.columns == POST.names
    assert to_sorted_tuples(
        posts_df, "id", "text", "timestamp_ms", "in_reply_to_user_id"
    ) == [
        (None, None, None, None),
        ("1", special_text, at(0), str(large_id)),
        ("2", "x", None, None),
        ("3", "", at(0), None),
    ]
    assert to_sorted_tuples(malformed_df, "value") == [('{"id": "cut',)]


def test_malformed_or_blank_first_line_does_not_drop_posts(spark, tmp_path):
    valid_lines = [json.dumps({"id": str(n)}) for n in range(100)]
    (tmp_path / "cut.json").write_text("\n".join(['{"id": "cut",', *valid_lines]))
    multiline_json = [
        "",
        "{",
        '  "id": "whole",',
        '  "more": [',
        '    {"id": "inner"}',
        "  ]",
        "}",
    ]
    (tmp_path / "blank.json").write_text("\n".join(multiline_json))
    posts_df, malformed_df = read_post_files(spark, tmp_path)
    assert to_sorted_tuples(posts_df, "id") == sorted(
        (str(n),) for n in [*range(100), "whole"]
    )
    assert to_sorted_tuples(malformed_df, "value") == [('{"id": "cut",',)]


def test_decode_rejects_trailing_text_after_json_object(spark):
    suffixes = [
        ',"x":1',
        ',"ended":true} garbage',
        ',{"tag": "b"}',
        '],"items":[{}',
        "]",
        "}",
        " x",
    ]
    df = frame(
        spark,
        "value string",
        [('{"tag": "a"}' + suffix,) for suffix in [" ", *suffixes]],
    )
    valid_df, rejected_df = decode(df, FEED_STOP)
    assert (valid_df.count(), rejected_df.count()) == (1, len(suffixes))


def test_uses_multiline_mode_only_for_files_with_quoted_line_breaks(spark, tmp_path):
    (tmp_path / "plain.txt").write_text('stop_id,stop_name\n1,"A, ""B"""\n2,5" pipe\n')
    (tmp_path / "broken.txt").write_text('stop_id,stop_name\n3,"North\nGate"\n')
    paths_by_layout = group_by_layout(spark, str(tmp_path))
    assert {
        layout.multi_line: paths[0][-9:] for layout, paths in paths_by_layout.items()
    }[False] == "plain.txt"
    stops = to_sorted_tuples(
        read_text_table(spark, str(tmp_path), "stops").rows, "stop_id", "stop_name"
    )
    assert stops == [("1", 'A, "B"'), ("2", '5" pipe'), ("3", "North\nGate")]


def test_decode_preserves_broker_metadata_columns(spark):
    df = frame(
        spark, "offset long, value string", [(1, '{"tag": "a"}'), (2, '{"tag": 1}')]
    )
    valid_df, rejected_df = decode(
        df.withColumn("value", F.col("value").cast("binary")), FEED_STOP
    )
    assert to_sorted_tuples(valid_df, "offset", "tag", "id") == [(1, "a", None)]
    assert to_sorted_tuples(rejected_df, "offset") == [(2,)]
