"""Point-in-time scheduled service, based on the extract in effect on each date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitide.defaults import TIMEZONE
from civitide.functions.times import local_date
from civitide.operators.joins import lookup
from civitide.operators.ranking import first_per_key
from civitide.operators.transit.calendar import get_active_services, get_agencies


def compute_effective_service(
    extracts: DataFrame,
    lines: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    routes: DataFrame,
    zone: str = TIMEZONE,
) -> DataFrame:
    """Count the effective extract's trips and stop times per date and route, and add their names.

    Each ``extract_time`` in ``extracts`` is effective from its local date until that of the next.
    ``lines`` holds the valid agency and calendar lines of all extracts. Every join is scoped to one
    extract, so loading a new extract does not change the results for earlier dates.
    """
    valid_from = local_date("extract_time", zone)
    # The unpartitioned window holds only one row per extract, regardless of network size.
    valid_to = F.lead(valid_from).over(Window.orderBy("extract_time"))
    periods = extracts.select("extract_time").distinct()
    periods = periods.select(
        "extract_time", valid_from.alias("begins"), valid_to.alias("ends")
    )
    active_services = lookup(
        get_active_services(lines, "extract_time"), periods, "extract_time"
    ).filter("begins <= service_date AND (ends <= service_date) IS NOT TRUE")

    trip_keys = ["extract_time", "trip_id"]
    route_keys = ["extract_time", "route_id"]
    agency_keys = ["extract_time", "agency_id"]
    stop_time_counts = stop_times.distinct().groupBy(*trip_keys).count()
    # Pre-aggregate per service so that the join does not fan out every trip by date.
    service_counts = (
        trips.select(*trip_keys, "route_id", "service_id")
        .filter("route_id IS NOT NULL")
        .distinct()
        .join(stop_time_counts, trip_keys, "left")
        .groupBy(*route_keys, "service_id")
        .agg(
            F.count("*").alias("trips"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("calls"),
        )
    )
    agency_names = first_per_key(get_agencies(lines), agency_keys, ["line_no"]).select(
        *agency_keys, "agency_name"
    )
    route_names = routes.select(*route_keys, "route_short_name", "agency_id").distinct()
    return (
        lookup(service_counts, active_services, ["extract_time", "service_id"])
        .groupBy("service_date", *route_keys)
        .agg(F.sum("trips").alias("trips"), F.sum("calls").alias("calls"))
        .join(
            lookup(route_names, agency_names, agency_keys, "left"), route_keys, "left"
        )
        .select(
            "service_date",
            *reversed(route_keys),
            "route_short_name",
            "agency_name",
            "trips",
            "calls"
        )
    )
