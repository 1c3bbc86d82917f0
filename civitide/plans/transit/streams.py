"""Streaming plans for arrivals. Each processes all available raw data and returns its result."""

from contextlib import closing
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from civitide.defaults import AS_OF, NUM_BATCHES, TIMEZONE
from civitide.operators.sensors.weather import OBSERVATIONS
from civitide.operators.transit.delays import get_scheduled_offsets
from civitide.operators.transit.feed import FEED_STOPS, PREDICTIONS
from civitide.plans import inputs
from civitide.scratch import materialize
from civitide.session import run_concurrently
from civitide.sinks.feed_table import FeedTable
from civitide.sources.replay import stream_table
from civitide.sources.tables import read_tables
from civitide.streaming import runner
from civitide.streaming.alerts import DisruptionAlerts
from civitide.streaming.delay_board import DelayBoard
from civitide.streaming.feed_monitors import RouteActivity, VehicleSessions

_ARRIVALS_TABLE = "arrival_messages"


def stream_arrival_upsert(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Upsert the stream into the prediction table, handling late messages, replays and restarts."""
    return inputs.stream_into_table(spark, data_dir, PREDICTIONS, store, batches)


def stream_delay_board(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    zone: str = TIMEZONE,
    store: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Refresh the stored delay board after each micro-batch, advancing its time up to ``as_of``."""
    store = inputs.resolve_store_path(spark, store)
    feed_stops_df = materialize(inputs.current(spark, data_dir, FEED_STOPS))
    board = DelayBoard(
        spark, store, feed_stops_df, inputs.schedule(spark, data_dir), zone, as_of
    )
    with closing(board):
        inputs.run_incremental_job(
            spark, data_dir, _ARRIVALS_TABLE, board, store, batches
        )
        if board.as_of < board.until:
            board.refresh(as_of)
    return board.read()


def stream_route_activity(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Aggregate message counts, vehicle counts and delivery lag by route and 15-minute window."""
    store = inputs.resolve_store_path(spark, store)
    return inputs.run_incremental_job(
        spark, data_dir, _ARRIVALS_TABLE, RouteActivity(spark, store), store, batches
    )


def stream_vehicle_sessions(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Sessionize each vehicle's activity in the live feed."""
    store = inputs.resolve_store_path(spark, store)
    return inputs.run_incremental_job(
        spark, data_dir, _ARRIVALS_TABLE, VehicleSessions(spark, store), store, batches
    )


def stream_disruption_alerts(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Generate alerts for hours in which a route's delays and rider posts are anomalous."""
    return _run_disruption_alerts(
        spark, data_dir, [_ARRIVALS_TABLE], ["posts"], store, batches
    )


def stream_watched_route_alerts(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Generate disruption alerts from the main feeds plus supplemental feeds for the busiest routes."""
    source_tables = [_ARRIVALS_TABLE, "watch_arrivals"], ["posts", "watch_posts"]
    return _run_disruption_alerts(spark, data_dir, *source_tables, store, batches)


def _run_disruption_alerts(
    spark: SparkSession,
    data_dir: str,
    arrival_tables: list[str],
    post_tables: list[str],
    store: str | None,
    batches: int,
) -> DataFrame:
    def union_streams(table_names: list[str]) -> DataFrame:
        streams = [
            stream_table(spark, data_dir, name, store, batches) for name in table_names
        ]
        return reduce(DataFrame.union, streams)

    store = inputs.resolve_store_path(spark, store)
    weather_table = FeedTable(spark, store, OBSERVATIONS, dated_by="dateTime")
    offsets_df = get_scheduled_offsets(
        *read_tables(spark, data_dir, "stops", "stop_times")
    )
    _, feed_stops_df, offsets_df, *streams = run_concurrently(
        spark,
        [
            lambda: inputs.run_incremental_job(
                spark, data_dir, "sensor_messages", weather_table, store, batches=1
            ),
            lambda: materialize(inputs.current(spark, data_dir, FEED_STOPS)),
            lambda: materialize(offsets_df),
            lambda: union_streams(arrival_tables),
            lambda: union_streams(post_tables),
        ],
    )
    alerts = DisruptionAlerts(spark, store, feed_stops_df, offsets_df, weather_table)
    runner.await_queries([runner.start(alerts.combine(*streams), alerts, store)])
    return alerts.read()
