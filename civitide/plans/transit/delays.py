"""Observed delay history and the performance metrics derived from it."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from civitide.defaults import AS_OF, TIMEZONE
from civitide.operators.sensors.weather import OBSERVATIONS
from civitide.operators.social.feed import POSTS
from civitide.operators.social.reports import post_report
from civitide.operators.transit import conditions, delays, forecasts, performance
from civitide.operators.transit.feed import (
    FEED_STOPS,
    PREDICTIONS,
    get_recent_predictions,
)
from civitide.plans import inputs
from civitide.scratch import materialize
from civitide.sinks.snapshots import SnapshotStore
from civitide.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def observed_stop_delays(
    spark: SparkSession, data_dir: str, zone: str = TIMEZONE
) -> DataFrame:
    """Compute delays by comparing each trip's final prediction at a stop with its scheduled time."""
    return delays.compute_observed_delays(
        _read_matched_predictions(spark, data_dir, zone)
    )


def trip_matched_delay_board(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, zone: str = TIMEZONE
) -> DataFrame:
    """Compare each stop's next vehicle with its own trip's schedule. Positive delays mean late."""
    messages_df = read_table(spark, data_dir, "arrival_messages")
    recent_df = get_recent_predictions(messages_df, as_of - delays.SAME_ARRIVAL_WINDOW)
    matched_df = inputs.match_to_latest_schedule(spark, data_dir, recent_df, zone)
    return delays.build_trip_matched_board(matched_df, as_of)


def route_on_time_performance(
    spark: SparkSession, data_dir: str, zone: str = TIMEZONE
) -> DataFrame:
    """Compute on-time performance by route and day, with route and network rollups."""
    return performance.compute_on_time_performance(
        observed_stop_delays(spark, data_dir, zone)
    )


def delay_percentiles_approx(
    spark: SparkSession, data_dir: str, zone: str = TIMEZONE
) -> DataFrame:
    """Compute approximate median and tail delay percentiles by route and hour of day."""
    return performance.compute_delay_percentiles(
        observed_stop_delays(spark, data_dir, zone), zone
    )


def vehicle_bunching(
    spark: SparkSession, data_dir: str, zone: str = TIMEZONE
) -> DataFrame:
    """Compare observed and scheduled headways between consecutive vehicles and flag bunching."""
    return performance.vehicle_bunching(observed_stop_delays(spark, data_dir, zone))


def route_excess_wait(
    spark: SparkSession, data_dir: str, zone: str = TIMEZONE
) -> DataFrame:
    """Compute the excess wait time caused by irregular headways, by route and day."""
    trips_df, stop_times_df, stops_df = read_tables(
        spark, data_dir, "trips", "stop_times", "stops"
    )
    offsets_df = materialize(delays.get_scheduled_offsets(stops_df, stop_times_df))
    feed_dfs = [
        inputs.current(spark, data_dir, feed) for feed in (PREDICTIONS, FEED_STOPS)
    ]
    # Force a sort-merge join: the offsets have too many rows to broadcast long before their
    # file size exceeds the broadcast threshold.
    matched_df = delays.match_to_schedule(*feed_dfs, offsets_df.hint("merge"), zone)
    services_df = inputs.read_active_services(spark, data_dir)
    return performance.compute_excess_wait(
        delays.get_final_predictions(matched_df), offsets_df, trips_df, services_df
    )


def missed_connections(
    spark: SparkSession, data_dir: str, zone: str = TIMEZONE
) -> DataFrame:
    """Measure how often scheduled transfers at a stop are missed due to late or early vehicles."""
    return performance.missed_connections(observed_stop_delays(spark, data_dir, zone))


def segment_running_times(
    spark: SparkSession, data_dir: str, zone: str = TIMEZONE
) -> DataFrame:
    """Compare observed and scheduled running times between stops to show where delay accumulates."""
    return performance.segment_running_times(
        observed_stop_delays(spark, data_dir, zone)
    )


def feed_trip_coverage(
    spark: SparkSession, data_dir: str, zone: str = TIMEZONE
) -> DataFrame:
    """Compute the share of scheduled trips reported by the live feed, by route and day."""
    return performance.compute_feed_trip_coverage(
        observed_stop_delays(spark, data_dir, zone),
        read_table(spark, data_dir, "trips"),
        inputs.read_active_services(spark, data_dir),
    )


def delay_by_weather(
    spark: SparkSession, data_dir: str, zone: str = TIMEZONE
) -> DataFrame:
    """Aggregate route delays by weather (dry, rain or snow), using each stop's nearest observation."""
    return conditions.aggregate_delay_by_weather(
        observed_stop_delays(spark, data_dir, zone),
        inputs.current(spark, data_dir, FEED_STOPS),
        inputs.current(spark, data_dir, OBSERVATIONS),
    )


def route_mentions_and_delay(
    spark: SparkSession, data_dir: str, zone: str = TIMEZONE
) -> DataFrame:
    """Aggregate rider mentions, official notices and delays by route and day."""
    report_df = post_report(inputs.current(spark, data_dir, POSTS))
    return conditions.aggregate_mentions_and_delay(
        report_df, observed_stop_delays(spark, data_dir, zone), zone
    )


def prediction_accuracy(
    spark: SparkSession, data_dir: str, zone: str = TIMEZONE
) -> DataFrame:
    """Measure the error of earlier predictions against the final one, by route and horizon."""
    labeled_df = forecasts.judged_predictions(
        _read_matched_predictions(spark, data_dir, zone)
    )
    return forecasts.prediction_accuracy(labeled_df)


def arrival_correction_model(
    spark: SparkSession,
    data_dir: str,
    test_from: date = date(2024, 1, 15),
    zone: str = TIMEZONE,
    store: str | None = None,
) -> DataFrame:
    """Model the feed's systematic errors on historical data and correct newer predictions.

    The test error and the uncorrected baseline are logged and written to ``evaluation``.
    """
    labeled_df = forecasts.judged_predictions(
        _read_matched_predictions(spark, data_dir, zone)
    )
    corrected_df = materialize(
        forecasts.correct_predictions(labeled_df, test_from, zone)
    )
    report_store = SnapshotStore(spark, inputs.resolve_store_path(spark, store))
    snapshot = report_store.write(
        {"evaluation": forecasts.evaluate_correction(corrected_df)}
    )
    log.info(
        "Arrival correction from %s on: %s",
        test_from,
        snapshot["evaluation"].first().asDict(),
    )
    return corrected_df


def _read_matched_predictions(
    spark: SparkSession, data_dir: str, zone: str
) -> DataFrame:
    predictions_df = inputs.current(spark, data_dir, PREDICTIONS)
    return inputs.match_to_latest_schedule(spark, data_dir, predictions_df, zone)
