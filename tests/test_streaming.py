"""Test streaming jobs with late messages, replays and restarts. All posts are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from civitide.operators.transit.feed import FEED_STOPS
from civitide.plans.social.streams import stream_author_profiles
from civitide.plans.transit.streams import stream_arrival_upsert
from civitide.plans.warehouse.raw_layer import stream_message_ingest
from civitide.sources.replay import stream_table
from civitide.sources.tables import table_path
from civitide.streaming import ingest, runner
from civitide.streaming.delay_board import DelayBoard
from civitide.streaming.feed_monitors import RouteActivity, VehicleSessions
from civitide.streaming.posts import AuthorProfiles, OfficialResponses, PostReport
from tests import samples
from tests.samples import at, post, prediction
from tests.support import (
    frame,
    track_rows_read,
    track_rows_shuffled,
    to_sorted_tuples,
    write_raw_layer,
)

HOUR, DAY = 3600, 86400


def deliver(spark, data_dir: Path, table: str, *rows: dict) -> None:
    """Append the rows to a raw table directory as a single Parquet file."""
    frame(spark, table, rows).coalesce(1).write.mode("append").parquet(
        table_path(data_dir, table)
    )


def test_restart_after_failed_batch_does_not_lose_or_duplicate_rows(spark, tmp_path):
    class FailingRouteActivity(RouteActivity):
        def apply(self, messages):
            super().apply(messages)
            raise RuntimeError("stopped before the batch was recorded")

    def run_job(job):
        stream = stream_table(spark, tmp_path, "arrival_messages", tmp_path)
        runner.await_queries([runner.start(stream, job, tmp_path)])
        return to_sorted_tuples(job.read(), "deliveries", "messages", "late_deliveries")

    deliver(spark, tmp_path, "arrival_messages", prediction(1), prediction(2, "n"))
    with pytest.raises(StreamingQueryException):
        run_job(FailingRouteActivity(spark, tmp_path))
    deliver(
        spark, tmp_path, "arrival_messages", prediction(3, received_at=at(30 * DAY))
    )
    assert run_job(RouteActivity(spark, tmp_path)) == [(3, 2, 1)]


def test_empty_source_directory_produces_empty_table(spark, tmp_path):
    Path(table_path(tmp_path, "arrival_messages")).mkdir()
    assert to_sorted_tuples(stream_arrival_upsert(spark, tmp_path)) == []


def test_ingest_processes_only_new_files_after_restart(spark, tmp_path):
    deliver(spark, tmp_path, "arrival_messages", prediction(1), prediction(2, None))
    deliver(spark, tmp_path, "posts", post(1))
    deliver(spark, tmp_path, "sensor_messages")
    stream_message_ingest(spark, tmp_path, tmp_path / "store")
    deliver(spark, tmp_path, "arrival_messages", prediction(3))
    counts_df = stream_message_ingest(spark, tmp_path, tmp_path / "store").drop(
        "received_date"
    )
    assert to_sorted_tuples(counts_df) == [("arrivals", 3, 2, 1), ("posts", 1, 1, 0)]


def test_ingest_parses_payload_once_and_resumes_from_decoded_output(spark, tmp_path):
    def ingest_and_count_sensor_readers(seq_no: int) -> int:
        # The truncated payload is synthetic test data.
        message = {
            "seq_no": seq_no,
            "received_at": at(0),
            "topic": "weather",
            "payload": "{",
        }
        deliver(spark, tmp_path, "sensor_messages", message)
        tables = {table for table, _ in ingest.TOPICS.values()}
        streams = {
            table: stream_table(spark, tmp_path, table, tmp_path) for table in tables
        }
        queries = ingest.start_ingest(streams, f"{tmp_path}/topics")
        runner.await_queries(queries)
        sources = [source for query in queries for source in query.lastProgress.sources]
        return sum("sensor_messages" in source.description for source in sources)

    deliver(spark, tmp_path, "arrival_messages")
    deliver(spark, tmp_path, "posts")
    assert ingest_and_count_sensor_readers(1) == ingest_and_count_sensor_readers(2) == 2
    counts_df = ingest.count_ingested_messages(spark, f"{tmp_path}/topics").drop(
        "received_date"
    )
    assert to_sorted_tuples(counts_df) == [("weather", 2, 0, 2)]


def make_board_inputs(spark) -> tuple:
    rows = {"trips": samples.trip(), "stop_times": samples.stop_time(time="12:30:00")}
    rows |= {"stops": samples.stop(), "routes": samples.route()}
    schedule_dfs = [frame(spark, name, [row]) for name, row in rows.items()]
    return (
        FEED_STOPS.current(frame(spark, "stop_map", [samples.feed_stop()])),
        schedule_dfs,
    )


def test_delay_board_falls_back_to_next_upcoming_prediction(spark, tmp_path):
    def open_board() -> DelayBoard:
        return DelayBoard(spark, tmp_path, *make_board_inputs(spark))

    def apply_and_read(*messages) -> list:
        open_board().apply(frame(spark, "arrival_messages", messages))
        return to_sorted_tuples(open_board().read(), "minute(predicted_at_local_time)")

    first_batch = [
        prediction(n, name, arrives=300 * n) for n, name in enumerate("abc", start=1)
    ]
    assert apply_and_read(*first_batch) == [(5,)]
    assert apply_and_read(prediction(4, "a", arrives=-5, published=0)) == [(10,)]
    open_board().refresh(at(601))
    assert apply_and_read(prediction(5, "a", arrives=700, published=-100)) == [(15,)]
    assert open_board().as_of == at(601)


def test_late_event_merges_two_sessions(spark, tmp_path):
    job = VehicleSessions(spark, tmp_path)

    def apply_and_read(*event_times: float) -> list:
        messages = [
            prediction(1, published=time, trip_tag=str(time > 0))
            for time in event_times
        ]
        job.apply(frame(spark, "arrival_messages", messages))
        return to_sorted_tuples(job.read().drop("vehicle"))

    separate_session = (at(3600.001), at(3600.001), 1, 1)
    assert len(apply_and_read(-100, 0, 2400, 3600.001)) == 3
    assert apply_and_read(1200) == [(at(-100), at(2400), 4, 2), separate_session]
    assert apply_and_read(1200, -1300) == [
        (at(-1300), at(2400), 5, 2),
        separate_session,
    ]


def test_late_original_post_does_not_overwrite_edit(spark, tmp_path):
    job = PostReport(spark, tmp_path)
    job.apply(frame(spark, "posts", [post(1, sent=5, text="edit")]))
    job.apply(frame(spark, "posts", [post(2, sent=0, text="original")]))
    assert to_sorted_tuples(job.read(), "content") == [("edit",)]


def test_profile_falls_back_when_edit_invalidates_latest_post(spark, tmp_path):
    def ingest_and_read(*posts: dict) -> list:
        deliver(spark, tmp_path, "posts", *posts)
        return to_sorted_tuples(
            stream_author_profiles(spark, tmp_path, tmp_path / "store"), "user_id", "id"
        )

    first_batch = [post(1, "old", 0), post(2, "new", 10), post(3, "only", user_id=2)]
    first_batch += [post(4, "moves", user_id=3), post(5, "stays", 50, user_id=5)]
    assert ingest_and_read(*first_batch) == [
        (1, "new"),
        (2, "only"),
        (3, "moves"),
        (5, "stays"),
    ]
    sensitive_flag = {"possibly_sensitive": True}
    edits = [
        post(6, "new", 11, **sensitive_flag),
        post(7, "only", 1, user_id=2, **sensitive_flag),
    ]
    edits += [post(8, "moves", 1, user_id=4), post(9, "late", 40, user_id=5)]
    assert (
        ingest_and_read(*edits)
        == ingest_and_read(*edits)
        == [(1, "old"), (4, "moves"), (5, "stays")]
    )


def test_matches_reply_that_arrives_before_parent_post(spark, tmp_path):
    job = OfficialResponses(spark, tmp_path)

    def apply_and_read(message: dict) -> list:
        job.apply(frame(spark, "posts", [message]))
        return to_sorted_tuples(job.read())

    assert (
        apply_and_read(post(1, "reply", 100, name="TTChelps", in_reply_to_id="ask"))
        == []
    )
    assert apply_and_read(post(2, "ask", 0)) == [("ask", "reply", 100_000)]
    assert apply_and_read(post(3, "ask", 60)) == [("ask", "reply", 40_000)]


def test_matches_reply_to_parent_post_across_midnight(spark, tmp_path):
    job = OfficialResponses(spark, tmp_path)
    midnight = 7 * HOUR
    job.apply(frame(spark, "posts", [post(1, "ask", midnight - 60)]))
    reply = post(2, "reply", midnight + 60, name="TTChelps", in_reply_to_id="ask")
    job.apply(frame(spark, "posts", [reply]))
    assert to_sorted_tuples(job.read()) == [("ask", "reply", 120_000)]


def test_new_event_extends_multi_day_session(spark, tmp_path):
    job = VehicleSessions(spark, tmp_path)
    for event_times in (range(0, 3 * DAY, 1200), [3 * DAY]):
        job.apply(
            frame(
                spark,
                "arrival_messages",
                [prediction(1, published=t) for t in event_times],
            )
        )
    assert to_sorted_tuples(job.read()) == [("v", at(0), at(3 * DAY), 217, 1)]


def test_stream_reads_rows_added_to_single_file_source(spark, tmp_path):
    messages = [prediction(1, "first"), prediction(2, "second")]
    for count in (1, 2):
        data_dir = write_raw_layer(tmp_path / "raw", arrival_messages=messages[:count])
        assert (
            stream_arrival_upsert(
                spark, data_dir, tmp_path / "store", batches=1
            ).count()
            == count
        )


def predictions_of(day: int) -> list[dict]:
    times = [day * DAY + 30 * n for n in range(40)]
    return [
        prediction(time, str(time), time + 900, time, vehicle=str(time % 7))
        for time in times
    ]


def posts_of(day: int) -> list[dict]:
    times = [day * DAY + 30 * n for n in range(40)]
    user_posts = [post(time, str(time), time, user_id=time) for time in times]
    reply = post(
        times[0] + 1, f"r{day}", times[1], 0, "TTChelps", in_reply_to_id=str(times[0])
    )
    return [*user_posts, reply]


@pytest.mark.parametrize(
    "kind", [DelayBoard, VehicleSessions, AuthorProfiles, OfficialResponses]
)
def test_rows_read_per_batch_do_not_grow_with_history(spark, tmp_path, kind):
    is_feed_job = kind in (DelayBoard, VehicleSessions)
    table, make_messages = (
        ("arrival_messages", predictions_of) if is_feed_job else ("posts", posts_of)
    )

    def count_rows_read(history_days: int) -> int:
        inputs = make_board_inputs(spark) if kind is DelayBoard else ()
        job = kind(spark, tmp_path / str(history_days), *inputs)
        prepare = getattr(job, "changes", lambda df: df)
        history = [
            message for day in range(-history_days, 0) for message in make_messages(day)
        ]
        job.apply(prepare(frame(spark, table, history)))
        with track_rows_read(spark) as read_counts:
            job.apply(prepare(frame(spark, table, make_messages(0))))
        return sum(read_counts)

    assert 0 < count_rows_read(20) <= 1.1 * count_rows_read(2)


def test_delay_board_does_not_shuffle_past_arrivals(spark, tmp_path):
    board = DelayBoard(spark, tmp_path, *make_board_inputs(spark))
    past_arrivals = [
        prediction(n, str(n), arrives=-n, published=-n - 60) for n in range(100, 2100)
    ]
    invalid_message = prediction(2, None, received_at=at(30))
    with track_rows_shuffled(spark) as shuffle_counts:
        board.apply(
            frame(
                spark,
                "arrival_messages",
                [*past_arrivals, prediction(1), invalid_message],
            )
        )
    assert 0 < sum(shuffle_counts) < 100
    assert to_sorted_tuples(board.read(), "minute(predicted_at_local_time)") == [(10,)]
    assert board.as_of == at(30)
