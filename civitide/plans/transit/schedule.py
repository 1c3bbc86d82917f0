"""Static schedule reports: timetables, data quality audits and planned service levels."""

from pyspark.sql import DataFrame, SparkSession

from civitide.operators.transit import (
    accessibility,
    audit,
    calendar,
    service,
    timetable,
)
from civitide.plans import inputs
from civitide.sources.tables import read_table, read_tables


def active_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active services for each date, based on the calendar and its exceptions."""
    return inputs.read_active_services(spark, data_dir)


def station_attribute_inheritance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stop with the time zone and wheelchair code inherited from its parent station."""
    agencies_df = calendar.get_agencies(inputs.calendar_lines(spark, data_dir))
    return timetable.inherit_station_attributes(
        read_table(spark, data_dir, "stops"), agencies_df
    )


def stop_calls_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stop time to its trip, stop and route, and fill in default values."""
    return timetable.denormalize_stop_times(*inputs.schedule(spark, data_dir))


def stop_time_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stop times, interpolating missing departure times between timed stops."""
    return timetable.interpolate_departures(read_table(spark, data_dir, "stop_times"))


def route_stop_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stops served by each route, with position and wheelchair boarding status."""
    return accessibility.route_stop_profile(*inputs.schedule(spark, data_dir))


def route_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's trips that serve a known stop, with wheelchair and bicycle flags."""
    return accessibility.route_trip_profile(*inputs.schedule(spark, data_dir))


def route_accessibility_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each route's wheelchair accessibility across vehicles and stops."""
    return accessibility.route_accessibility_summary(*inputs.schedule(spark, data_dir))


def sequence_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequence numbers or distances that fail to increase along a trip or shape."""
    return audit.find_sequence_violations(
        *read_tables(spark, data_dir, "stop_times", "shapes")
    )


def schedule_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dangling foreign keys and unreferenced records that the reports would silently drop."""
    lines_df = inputs.calendar_lines(spark, data_dir)
    return audit.audit_referential_integrity(
        *inputs.schedule(spark, data_dir),
        read_table(spark, data_dir, "shapes"),
        calendar.get_active_services(lines_df),
        calendar.get_agencies(lines_df),
    )


def schedule_extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips added, removed or changed between the two latest extracts."""
    return audit.diff_latest_extracts(*_read_trips_and_stop_times(spark, data_dir))


def block_layovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the layover before each trip in a block and flag trips infeasible for one vehicle."""
    return service.block_layovers(*_read_trips_and_stop_times(spark, data_dir))


def scheduled_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frequency, service span and expected wait by route, service, direction and stop."""
    return service.scheduled_headways(*_read_trips_and_stop_times(spark, data_dir))


def daily_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip counts, time in service and peak vehicles by route and calendar date."""
    services_df = inputs.read_active_services(spark, data_dir)
    return service.daily_service_levels(
        *_read_trips_and_stop_times(spark, data_dir), services_df
    )


def stop_service_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster stops by the time-of-day distribution of their weekday departures."""
    profiles_df = service.build_departure_profiles(
        *_read_trips_and_stop_times(spark, data_dir)
    )
    return service.cluster_profiles(profiles_df, clusters)


def _read_trips_and_stop_times(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "trips", "stop_times")
