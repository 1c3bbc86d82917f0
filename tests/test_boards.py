"""Test board options and check that published views match their operators."""

from datetime import datetime

import pytest

from civitide.defaults import AS_OF
from civitide.operators.social.feed import POSTS
from civitide.operators.social.reports import author_profiles
from civitide.operators.transit import boards, calendar
from civitide.operators.transit.feed import FEED_STOPS, PREDICTIONS
from civitide.plans import all_plans
from tests import awkward, samples
from tests.samples import stop_time, prediction, trip
from tests.support import (
    assert_same_rows,
    frame,
    records,
    to_sorted_tuples,
    utc,
    write_raw_layer,
)

PLANS = all_plans()
VIEWS = {
    "reporting_tweets": "post_report",
    "reporting_twitter_handles": "author_profiles",
    "reporting_next_scheduled_arrivals": "next_scheduled_arrivals",
    "reporting_next_predicted_arrivals": "next_predicted_arrivals",
    "reporting_current_arrival_delay": "current_arrival_delay",
    "reporting_route_stop_profile": "route_stop_profile",
    "reporting_route_trip_profile": "route_trip_profile",
}


def scheduled(spark, trips, stop_times, as_of=AS_OF, **options):
    stops_df = frame(spark, "stops", [samples.stop()])
    routes_df = frame(spark, "routes", [samples.route()])
    schedule_dfs = (
        frame(spark, "trips", trips),
        frame(spark, "stop_times", stop_times),
        stops_df,
        routes_df,
    )
    return boards.next_scheduled_arrivals(
        boards.build_day_schedule(*schedule_dfs, as_of, **options), as_of
    )


def get_predicted_arrivals(spark, messages, **options):
    predictions_df = PREDICTIONS.current(frame(spark, "arrival_messages", messages))
    feed_stops_df = FEED_STOPS.current(frame(spark, "stop_map", [samples.feed_stop()]))
    return boards.next_predicted_arrivals(
        predictions_df, feed_stops_df, AS_OF, **options
    )


def departures(board_df) -> list[datetime]:
    return [time for (time,) in to_sorted_tuples(board_df, "scheduled_at_utc_time")]


def test_late_vehicle_is_reported_early_unless_positive_is_late(spark):
    arrival_dfs = get_predicted_arrivals(
        spark, [prediction(1, arrives=600)]
    ), scheduled(spark, [trip()], [stop_time()])
    columns = ("delay_minutes", "delay_category", "predicted_at_local_time")
    predicted_time = datetime(2024, 1, 16, 12, 10)
    assert to_sorted_tuples(boards.delay_board(*arrival_dfs, AS_OF), *columns) == [
        (-10, "early", predicted_time)
    ]
    corrected_df = boards.delay_board(*arrival_dfs, AS_OF, positive_is_late=True)
    assert to_sorted_tuples(corrected_df, *columns) == [(10, "delayed", predicted_time)]


def test_selects_service_by_local_day_of_week(spark):
    trips = [trip(service, service_id=service) for service in "123"]
    stop_times = [stop_time(service, time=f"23:0{service}:00") for service in "123"]
    saturday_night = utc("2024-07-14 02:00:00")
    assert departures(scheduled(spark, trips, stop_times, saturday_night)) == [
        utc("2024-07-14 03:02")
    ]
    paris_df = scheduled(spark, trips, stop_times, saturday_night, zone="Europe/Paris")
    assert departures(paris_df) == [utc("2024-07-14 21:03")]


def test_calendar_overrides_default_services(spark):
    holiday = samples.schedule_file(
        "calendar_dates.txt",
        "service_id,date,exception_type",
        "1,20240116,2",
        "4,20240116,1",
    )
    files_df = frame(spark, "schedule_files", [samples.WEEKDAY_CALENDAR, holiday])
    services = calendar.get_active_services(calendar.get_latest_valid_lines(files_df))
    trips = [trip(), trip("h", service_id="4")]
    stop_times = [stop_time(), stop_time("h", time="13:00:00")]
    assert departures(scheduled(spark, trips, stop_times, services=services)) == [
        samples.at(3600)
    ]


def test_overnight_includes_trips_from_previous_service_day(spark):
    stop_times = [stop_time(time="24:45:00"), stop_time(time="5:00:00")]
    as_of = utc("2024-01-16 05:30")
    assert departures(scheduled(spark, [trip()], stop_times, as_of)) == [
        utc("2024-01-16 10:00")
    ]
    overnight_df = scheduled(spark, [trip()], stop_times, as_of, overnight=True)
    assert departures(overnight_df) == [utc("2024-01-16 05:45")]


def test_revision_replaces_stale_prediction_only_with_latest_per_trip(spark):
    messages = [prediction(1, "stale", 60, -300), prediction(2, "revised", 240, -10)]
    column = "arriving_on_epoch_time"
    assert to_sorted_tuples(get_predicted_arrivals(spark, messages), column) == [
        (samples.at(60),)
    ]
    assert to_sorted_tuples(
        get_predicted_arrivals(spark, messages, latest_per_trip=True), column
    ) == [(samples.at(240),)]


def test_author_profiles_can_exclude_official_accounts(spark):
    posts = [
        samples.post(1, "1", user_id=1, name="TTChelps"),
        samples.post(2, "2", user_id=2),
    ]
    posts_df = POSTS.current(frame(spark, "posts", posts))
    assert to_sorted_tuples(author_profiles(posts_df), "user_id") == [(1,), (2,)]
    assert to_sorted_tuples(
        author_profiles(posts_df, always_exclude_official=True), "user_id"
    ) == [(2,)]


def test_delay_board_is_sorted_by_route_direction_and_stop_sequence(spark, data_dir):
    board = records(PLANS["current_arrival_delay"](spark, data_dir))
    columns = ("route_short_name", "direction_id", "stop_sequence")
    sort_keys = [[(row[name] is None, row[name]) for name in columns] for row in board]
    assert sort_keys == sorted(sort_keys)


@pytest.fixture(scope="module")
def republished(spark, data_dir, tmp_path_factory) -> str:
    """Return a namespace published from another dataset, then republished from ``data_dir``."""
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    for source in (
        write_raw_layer(warehouse_dir / "other", **awkward.tables()),
        data_dir,
    ):
        PLANS["warehouse_publish"](
            spark, source, warehouse_dir / "store", namespace="republished"
        )
        assert spark.table("republished.reporting_tweets").count()
    return "republished"


@pytest.mark.parametrize("view", VIEWS)
def test_view_matches_operator_output(spark, data_dir, republished, view):
    view_df = spark.table(f"{republished}.{view}")
    operator_df = PLANS[VIEWS[view]](spark, data_dir)
    assert view_df.dtypes == operator_df.dtypes
    assert_same_rows(view_df, operator_df)
