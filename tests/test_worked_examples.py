"""Test reports on small inputs against hand-calculated results."""

import math
from datetime import date

import pytest

from civitide.plans import all_plans
from tests import samples
from tests.samples import (
    EXTRACT_TIME,
    OLD_EXTRACT_TIME,
    WEEKDAY_CALENDAR,
    at,
    stop_time,
    prediction,
    trip,
)
from tests.support import to_sorted_tuples, write_raw_layer

PLANS = all_plans()
SECONDS_PER_DAY = 86400

# (scheduled, observed) seconds after noon for four trips on a ten-minute headway; c overtakes b.
OVERTAKING_TRIP_TIMES = {
    "a": (0, 0),
    "b": (600, 1210),
    "c": (1200, 1200),
    "d": (1800, 1800),
}


@pytest.fixture
def report(spark, tmp_path):
    """Return a plan runner that defaults to two mapped stops, one route and a weekday calendar."""

    def run_plan(name: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        default_tables = {
            "stops": [samples.stop(), samples.stop("far", stop_code="200")],
            "stop_map": [samples.feed_stop(), samples.feed_stop(2, "far", "200")],
            "routes": [samples.route()],
            "schedule_files": [WEEKDAY_CALENDAR],
        }
        return to_sorted_tuples(
            PLANS[name](spark, write_raw_layer(tmp_path, **default_tables | tables)),
            *columns,
        )

    return run_plan


def clock(seconds_after_noon: int) -> str:
    return f"{12 + seconds_after_noon // 3600}:{seconds_after_noon // 60 % 60:02}:{seconds_after_noon % 60:02}"


def make_single_stop_trips(
    trip_times: dict[str, tuple[int, int | None]],
) -> dict[str, list[dict]]:
    """Build tables for single-stop trips from (scheduled, observed) seconds after noon.

    Trips whose observed time is None get no arrival message.
    """
    arrivals = [
        (trip_id, observed)
        for trip_id, (_, observed) in trip_times.items()
        if observed is not None
    ]
    return {
        "trips": [trip(trip_id) for trip_id in trip_times],
        "stop_times": [
            stop_time(trip_id, time=clock(scheduled))
            for trip_id, (scheduled, _) in trip_times.items()
        ],
        "arrival_messages": [
            prediction(seq_no, trip_id, observed, observed - 30, trip_tag=trip_id)
            for seq_no, (trip_id, observed) in enumerate(arrivals)
        ],
    }


def test_observed_delays_use_latest_prediction_per_trip(report):
    tables = make_single_stop_trips(OVERTAKING_TRIP_TIMES)
    tables["arrival_messages"] += [
        prediction(9, "early guess", 700, -600, trip_tag="b")
    ]
    delays = report("observed_stop_delays", "trip_id", "delay_seconds", **tables)
    assert delays == [("a", 0), ("b", 610), ("c", 0), ("d", 0)]


def test_overtaken_vehicle_is_flagged_as_bunched(report):
    gap_columns = "observed_gap_seconds", "scheduled_gap_seconds"
    actual = report(
        "vehicle_bunching",
        "trip_id",
        *gap_columns,
        "is_bunched",
        **make_single_stop_trips(OVERTAKING_TRIP_TIMES),
    )
    assert actual == [
        ("b", 10, -600, True),
        ("c", 1200, 1200, False),
        ("d", 590, 1200, False),
    ]


def test_excess_wait_uses_headways_in_scheduled_order_and_skips_unobserved_hours(
    report,
):
    tables = make_single_stop_trips(
        OVERTAKING_TRIP_TIMES | {"unwatched": (2400, None), "evening": (20_000, 20_000)}
    )
    columns = "gaps", "scheduled_wait_seconds", "round(excess_wait_seconds)"
    assert report("route_excess_wait", *columns, **tables) == [(3, 300, 197)]


def test_calendar_delay_board_ignores_next_day_predictions_and_other_trips(report):
    tables = make_single_stop_trips({"ahead of it": (60, None), "t": (600, None)})
    next_day_messages = [
        prediction(2, "next run", SECONDS_PER_DAY + 600, SECONDS_PER_DAY),
        prediction(3, "m", SECONDS_PER_DAY + 600, SECONDS_PER_DAY),
    ]
    tables["arrival_messages"] = [prediction(1, "m", 600, -60), *next_day_messages]
    board = report(
        "calendar_delay_board", "trip_id", "delay_minutes", "delay_category", **tables
    )
    assert board == [("t", 0, "on-time")]


def test_connection_uses_first_departure_after_minimum_transfer_time(report):
    inbound_trips = {"in 1": (0, 50), "in 2": (100, 100), "in 3": (5000, 5000)}
    connecting_trips = {
        "too soon": (59, 59),
        "x": (60, 100),
        "y": (60, 900),
        "last": (1300, 1400),
    }
    tables = make_single_stop_trips(inbound_trips | connecting_trips)
    for message in tables["arrival_messages"][len(inbound_trips) :]:
        message["route_id"] = "8"
    assert report("missed_connections", **tables) == [
        ("tag", "7", "8", 2, 1, 630.0, 675.0)
    ]


def test_segment_times_have_exact_percentiles(report):
    tables = make_single_stop_trips(dict.fromkeys("abc", (0, 0)))
    for n, (trip_id, duration) in enumerate({"a": 100, "b": 140, "c": 300}.items(), 10):
        tables["stop_times"].append(stop_time(trip_id, "far", clock(120), 2))
        tables["arrival_messages"] += [
            prediction(n, str(n), duration, trip_tag=trip_id, stop_tag="far")
        ]
    assert report("segment_running_times", **tables) == [
        ("7", "tag", "far", 3, 120, 180, 140, 300)
    ]


def test_prediction_accuracy_is_measured_against_final_prediction(report):
    prediction_times = [(600, 540), (630, 0), (500, -200), (660, 400)]
    messages = [
        prediction(n, str(n), *times) for n, times in enumerate(prediction_times)
    ]
    actual = report(
        "prediction_accuracy", stop_times=[stop_time()], arrival_messages=messages
    )
    assert actual == [("7", 3, 1, 60, 60, 1), ("7", 10, 2, -35, 65, 0.5)]


def test_interpolates_missing_stop_times_by_distance_with_position_fallback(report):
    times_and_distances = [
        ("1:00:00", 0.0),
        (None, 1.0),
        ("soon", None),
        ("1:20:00", 4.0),
        (None, 5.0),
    ]
    stop_times = [
        stop_time("t", "s", time, n, shape_dist_traveled=km)
        for n, (time, km) in enumerate(times_and_distances)
    ]
    columns = "stop_sequence", "departure_seconds", "basis"
    assert report("stop_time_interpolation", *columns, stop_times=stop_times) == [
        *[(0, 3600, "given"), (1, 3900, "distance"), (2, 4400, "position")],
        *[(3, 4800, "given"), (4, None, "none")],
    ]


def make_block_trips(**intervals: tuple[int, int]) -> dict[str, list[dict]]:
    return {
        "trips": [trip(trip_id, block_id="block") for trip_id in intervals],
        "stop_times": [
            stop_time(trip_id, "s", clock(time), n)
            for trip_id in intervals
            for n, time in enumerate(intervals[trip_id])
        ],
    }


def test_layover_is_measured_from_latest_end_of_preceding_trips(report):
    tables = make_block_trips(a=(0, 3000), b=(1000, 2000), c=(3300, 4000))
    actual = report(
        "block_layovers", "trip_id", "layover_seconds", "is_conflict", **tables
    )
    assert actual == [("a", None, False), ("b", -2000, True), ("c", 300, False)]


def test_back_to_back_trips_do_not_increase_peak_concurrency(report):
    tables = make_block_trips(a=(0, 3000), b=(1000, 2000), c=(2000, 2500))
    service_levels = report("daily_service_levels", **tables)
    assert len(service_levels) == 10 and service_levels[0] == (
        date(2024, 1, 8),
        "r",
        3,
        4500,
        2,
        44_200,
    )


def test_heart_rate_episode_ends_on_low_sample_or_long_gap(report):
    heart_rates = {0: 120, 300: 150, 600: 135, 660: 119, 700: 170, 1000: 170, 1301: 170}
    payload = samples.heart_rate(
        *[{"time": clock(t), "value": rate} for t, rate in heart_rates.items()]
    )
    messages = [samples.sensor_message(1, "heart_rate", payload)]
    episodes = report("heart_rate_episodes", sensor_messages=messages)
    assert episodes == [("u", at(0), at(600), 3, 150, 135)]


def test_search_scores_are_bm25(report):
    titles = {"a": "Bus bus ridership", "b": "Parks", "c": "Bus stops"}
    packages = [
        samples.visit(n, name, title=title)
        for n, (name, title) in enumerate(titles.items())
    ]
    tables = {
        "portal_packages": packages,
        "portal_replies": samples.organization_replies(),
    }
    bus_idf = math.log(1 + 1.5 / 2.5)
    ridership_idf = math.log(1 + 2.5 / 1.5)
    assert report(
        "catalogue_search", "position", "left(qualified_name, 1)", "score", **tables
    ) == [
        (1, "a", pytest.approx(bus_idf * 4.4 / 3.65 + ridership_idf * 2.2 / 2.65)),
        (2, "c", pytest.approx(bus_idf)),
    ]


def test_schedule_archive_contains_all_eight_tables(report):
    agency_lines = (
        "agency_id,agency_name,agency_timezone",
        "A,Quay Lines,America/Toronto",
    )
    holiday_lines = "service_id,date,exception_type", "1,20240115,2"
    files = [
        samples.schedule_file("agency.txt", *agency_lines),
        samples.schedule_file(
            "agency.txt", *agency_lines, extract_time=OLD_EXTRACT_TIME
        ),
        samples.schedule_file("calendar_dates.txt", *holiday_lines),
    ]
    tables = make_block_trips(a=(0, 60)) | {
        "shapes": [{"shape_id": "line", "extract_time": EXTRACT_TIME}]
    }
    actual = report(
        "schedule_archive", schedule_files=[*files, WEEKDAY_CALENDAR], **tables
    )
    row_counts = {
        "agency": 1,
        "calendar": 1,
        "calendar_dates": 1,
        "routes": 1,
        "shapes": 1,
    }
    row_counts |= {"stop_times": 2, "stops": 2, "trips": 1}
    assert actual == [
        ("agency", OLD_EXTRACT_TIME, 1),
        *[(name, EXTRACT_TIME, n) for name, n in row_counts.items()],
    ]


def test_portal_call_health_distinguishes_failure_types(report):
    outcomes = [
        ("a", {"status": None}),
        ("a", {}),
        ("b", {"status": 500}),
        ("b", {"body": '{"r'}),
    ]
    responses = [
        samples.reply(n, "organization_show", slug, {}, **fields)
        for n, (slug, fields) in enumerate(outcomes)
    ]
    assert report("portal_call_health", portal_replies=responses)[0][2:] == (
        2,
        1,
        4,
        1,
        1,
        1,
    )


def test_pointer_audit_reports_reason_for_each_invalid_reference(report):
    references = {
        "a": None,
        "b": "a",
        "c": "b",
        "d": "d",
        "e": "nowhere",
        "f": "g",
        "g": None,
    }
    package = samples.visit(
        1, "p", *[samples.resource(*reference) for reference in references.items()]
    )
    tables = {
        "portal_packages": [package],
        "portal_replies": samples.organization_replies(),
    }
    actual = dict(report("resource_pointer_audit", "resource_id", "problem", **tables))
    assert actual == {"c": "a_copy", "d": "itself", "e": "unknown", "f": "listed_later"}
