"""Test disruption alerts with injected disruptions. All arrivals and posts are synthetic."""

import random

import pytest

from civitide.operators.sensors.weather import OBSERVATIONS
from civitide.operators.transit.disruptions import score_signals
from civitide.plans.transit.streams import stream_disruption_alerts
from civitide.scratch import materialize
from civitide.sinks.feed_table import FeedTable
from civitide.streaming.alerts import DisruptionAlerts
from tests import samples
from tests.samples import at, post, prediction
from tests.support import (
    assert_same_rows,
    frame,
    track_rows_read,
    track_rows_shuffled,
    to_sorted_tuples,
)

HOUR, DAY = 3600, 86400

# Service hours as offsets from noon, and the maximum number of vehicles per route per hour.
SERVICE, VEHICLES = range(-6, 10), 40


def make_alert_job(spark, root, weather_messages=(), routes="7") -> DisruptionAlerts:
    weather_table = FeedTable(spark, root, OBSERVATIONS, dated_by="dateTime")
    weather_table.apply(frame(spark, "sensor_messages", weather_messages))
    stops_df = frame(
        spark, "stop_map", [samples.feed_stop(latitude="43.7", longitude="-79.4")]
    )
    offsets = [
        (f"{route}-{hour % 24}-{vehicle}", "100", (12 + hour) * HOUR + 120)
        for route in routes
        for hour in SERVICE
        for vehicle in range(VEHICLES)
    ]
    schema = "trip_id string, stop_code string, offset_seconds int"
    return DisruptionAlerts(
        spark, root, stops_df, frame(spark, schema, offsets), weather_table
    )


def make_arrival_prediction(
    start: int, vehicle: int, delay: int, route: str = "7", sent: int = 0
) -> dict:
    trip_id = f"{route}-{start // HOUR % 24}-{vehicle}"
    arrival_time = start + 120 + delay
    return prediction(
        0,
        f"{trip_id}-{arrival_time}-{sent}",
        arrival_time,
        arrival_time + sent,
        trip_tag=trip_id,
        route_id=route,
    )


def complaint(time: int, route: str = "7") -> dict:
    return post(time, f"{route}-{time}", time, text=f"Route {route} is stuck")


def feed(job: DisruptionAlerts, arrivals: list[dict], posts: list[dict]) -> None:
    spark = job.spark
    job.apply(
        job.combine(
            frame(spark, "arrival_messages", arrivals), frame(spark, "posts", posts)
        )
    )


def test_alerts_are_independent_of_batch_count(spark, data_dir):
    single_batch_df, multi_batch_df = (
        stream_disruption_alerts(spark, data_dir, batches=n) for n in (1, 3)
    )
    assert not single_batch_df.isEmpty()
    assert_same_rows(multi_batch_df, single_batch_df)


def test_weather_delays_and_duplicates_do_not_trigger_alerts(spark, tmp_path):
    """Simulate four service days where snow always adds ten minutes of delay. The last day has one
    hour each of severe dry-weather delays, minor delays with complaints, and complaints only.
    """
    window_starts = [
        day * DAY + hour * HOUR for day in range(-3, 1) for hour in SERVICE
    ]
    snowy_hours = {
        start
        for start in window_starts
        if start // HOUR % 24 in (0, 1, 2) and start != -2 * DAY
    }
    delay_hour = 5 * HOUR
    mixed_hour = 7 * HOUR
    duplicate_hour = 9 * HOUR
    posts_hour = 11 * HOUR
    delays = (
        dict.fromkeys(window_starts, 30)
        | dict.fromkeys(snowy_hours, 630)
        | {delay_hour: 900, mixed_hour: 400}
    )
    weather_messages = [
        samples.sensor_message(
            n, "weather", samples.weather(start + 60, snow={"oneHour": snowfall})
        )
        for n, start in enumerate(window_starts)
        for snowfall in [int(start in snowy_hours)]
    ]
    job = make_alert_job(spark, tmp_path, weather_messages)

    def ingest_and_get_alerts(arrivals: list[dict], posts: list[dict]) -> list:
        feed(job, arrivals, posts)
        last_day_df = job.read().filter("window_start >= '2024-01-16 05:00:00Z'")
        return to_sorted_tuples(last_day_df, "window_start", "evidence")

    predictions = [
        make_arrival_prediction(start, n, delays[start])
        for start in window_starts[:-1]
        for n in range(3)
    ]
    predictions += [
        make_arrival_prediction(duplicate_hour, 0, 2000, sent=-sent)
        for sent in range(5)
    ]
    posts = [
        *map(
            complaint,
            [*range(mixed_hour, mixed_hour + 4), *range(posts_hour, posts_hour + 6)],
        )
    ]
    edited_post_fields = {
        "id": "edited",
        "created_at": "Wed Jan 17 02:00:00 +0000 2024",
    }
    posts += [
        complaint(duplicate_hour + revision * HOUR) | edited_post_fields
        for revision in range(8)
    ]

    alerts = ingest_and_get_alerts(predictions, posts)
    expected_evidence = {
        delay_hour: "delays",
        mixed_hour: "delays_and_posts",
        posts_hour: "posts",
    }
    assert alerts == [
        (at(start), evidence) for start, evidence in expected_evidence.items()
    ]
    hourly_counts = to_sorted_tuples(
        job.hours.read(), "window_start", "arrivals", "rider_posts"
    )
    assert (at(duplicate_hour), 1, 1) in hourly_counts
    late_messages = [
        make_arrival_prediction(delay_hour, n, 0) | {"received_at": at(30 * DAY)}
        for n in range(3, 33)
    ]
    assert ingest_and_get_alerts(late_messages, []) == alerts[1:]


def test_recall_and_false_positive_rate_on_injected_disruptions(
    spark, tmp_path, record_property
):
    """Simulate a noisy week on eight routes with a rush hour. In the last four days, thirty
    route-hours get five to ten minutes of extra delay, five to nine extra complaints, or both.
    """
    rng, routes = random.Random(1), "12345678"
    window_starts = [
        day * DAY + hour * HOUR for day in range(-6, 1) for hour in SERVICE
    ]
    route_hours = [(route, start) for route in routes for start in window_starts]
    evaluated = [
        (route, start) for route, start in route_hours if start >= -3 * DAY - 6 * HOUR
    ]
    injected = {
        route_hour: rng.choice(["late", "talk", "both"])
        for route_hour in rng.sample(evaluated, 30)
    }
    arrivals, posts = [], []
    for route, start in route_hours:
        disruption_type = injected.get((route, start))
        delay = 20 * int(route) + 120 * (start // HOUR % 24 == 5) + rng.gauss(0, 30)
        delay += rng.randint(300, 600) * (disruption_type in ("late", "both"))
        arrivals += [
            make_arrival_prediction(start, n, round(rng.gauss(delay, 60)), route)
            for n in range(5)
        ]
        complaint_count = sum(rng.random() < 0.05 for _ in range(4))
        complaint_count += rng.randint(5, 9) * (disruption_type in ("talk", "both"))
        posts += [complaint(start + n, route) for n in range(complaint_count)]

    job = make_alert_job(spark, tmp_path, routes=routes)
    feed(job, arrivals, posts)
    alerts = set(to_sorted_tuples(job.read(), "route_short_name", "window_start"))
    flagged = {
        (route, start) for route, start in evaluated if (route, at(start)) in alerts
    }
    recall = len(flagged & injected.keys()) / len(injected)
    false_positive_rate = len(flagged - injected.keys()) / (
        len(evaluated) - len(injected)
    )
    record_property("recall", recall)
    record_property("false_alarms", false_positive_rate)
    assert recall >= 0.9 and false_positive_rate <= 0.01


def test_scoring_shuffles_fewer_rows_than_it_outputs(spark):
    hourly_df = spark.range(100 * 48).selectExpr(
        "int(id % 48 div 24) AS day",
        f"timestamp_seconds(id % 48 * {HOUR}) AS window_start",
        "string(id div 48) AS route_short_name",
        "3L AS arrivals",
        "60D + 90 * day AS mean_delay_seconds",
        "0L AS rider_posts",
        "'dry' AS weather",
    )
    scored_df = score_signals(materialize(hourly_df), zone="UTC")
    with track_rows_shuffled(spark) as shuffle_counts:
        actual = to_sorted_tuples(scored_df, "usual_delay_seconds", "delay_score")
    assert actual == [pytest.approx((60, 3))] * 2400
    assert sum(shuffle_counts) < 2400


def test_batch_scans_stored_arrivals_for_its_day_once(spark, tmp_path):
    job = make_alert_job(spark, tmp_path)
    feed(
        job, [make_arrival_prediction(0, 0, 30, sent=-sent) for sent in range(3000)], []
    )
    with track_rows_read(spark) as read_counts:
        feed(job, [make_arrival_prediction(0, 0, 30, sent=1) | {"route_id": "8"}], [])
    assert 3000 < sum(read_counts) < 4000
    route_totals_df = job.hours.read().groupBy("route_short_name").sum("arrivals")
    assert to_sorted_tuples(route_totals_df) == [("8", 1)]
