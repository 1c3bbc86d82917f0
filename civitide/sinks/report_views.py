"""Spark SQL definitions of the seven report views over the warehouse's raw tables.

Persistent views can only be defined in SQL, not from a DataFrame. The queries share their
constants with the operators, and tests check that each view matches its operator's output.
"""

from collections.abc import Iterable
from datetime import datetime

from civitide.functions.times import DAY, to_epoch_micros
from civitide.operators.social.reports import HOME_CITY, OFFICIAL_ACCOUNTS, SITE_URL
from civitide.operators.transit.accessibility import NO, YES
from civitide.operators.transit.boards import (
    DELAYED_FROM,
    EARLY_BELOW,
    ROUTE_TYPES,
    DEFAULT_SERVICES_BY_WEEKDAY,
)


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def as_of_sql(as_of: datetime | None) -> str:
    """Return a SQL expression for ``as_of``, or for the query execution time if it is None."""
    return (
        f"timestamp_micros({to_epoch_micros(as_of)})"
        if as_of
        else "current_timestamp()"
    )


def build_report_view_queries(
    namespace: str,
    now: str,
    zone: str,
    predictions_table: str = "raw_next_vehicle_arrival",
) -> dict[str, str]:
    """Return the query for each view, keyed by view name in dependency order.

    ``now`` is the SQL expression for the arrival boards' as-of time. ``predictions_table`` names
    the prediction table, or a subset of it that contains all arrivals from that time onward.
    """
    zone = quoted(zone)
    return {
        "reporting_tweets": _posts_query(namespace),
        "reporting_twitter_handles": _authors_query(namespace, zone),
        "reporting_next_scheduled_arrivals": _scheduled_arrivals_query(
            namespace, now, zone
        ),
        "reporting_next_predicted_arrivals": _predicted_arrivals_query(
            namespace, now, predictions_table
        ),
        "reporting_current_arrival_delay": _delay_board_query(namespace, now, zone),
        "reporting_route_stop_profile": _route_stops_query(namespace),
        "reporting_route_trip_profile": _route_trips_query(namespace),
    }


def _case_sql(expr: str, cases: Iterable[tuple[object, object]]) -> str:
    def to_literal(constant: object) -> str:
        return quoted(constant) if isinstance(constant, str) else str(constant)

    branches = " ".join(
        f"WHEN {to_literal(key)} THEN {to_literal(value)}" for key, value in cases
    )
    return f"CASE {expr} {branches} END"


def _flag_sql(column: str) -> str:
    return _case_sql(column, [(YES, True), (NO, False)])


def _local_time_sql(timestamp: str, zone: str) -> str:
    micros = f"unix_micros(from_utc_timestamp({timestamp}, {zone}))"
    return f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def _minutes_between_sql(start: str, end: str) -> str:
    return f"bigint(round((unix_seconds({end}) - unix_seconds({start})) / 60))"


def _is_official_sql() -> str:
    return f"user_screen_name IN ({', '.join(map(quoted, OFFICIAL_ACCOUNTS))})"


def _posts_query(namespace: str) -> str:
    return f"""
        SELECT user_screen_name, '@' || user_screen_name AS user_twitter_handle,
            coalesce(full_text, text) AS content,
            {quoted(SITE_URL)} || user_screen_name || '/status/' || id AS tweet_url,
            {_is_official_sql()} AS from_ttc,
            user_screen_name = {quoted(OFFICIAL_ACCOUNTS[0])} AS is_notice,
            retweet_of_id IS NOT NULL AS is_retweet, in_reply_to_id IS NOT NULL AS is_reply,
            CASE WHEN in_reply_to_id IS NOT NULL THEN 'reply'
                WHEN retweet_of_id IS NOT NULL THEN 'retweet' ELSE 'first' END AS tweet_type,
            user_name, retweet_of_id, in_reply_to_id, in_reply_to_screen_name, in_reply_to_user_id,
            quote_count, reply_count, retweet_count, favorite_count, user_url, user_location,
            user_followers_count, user_favourites_count, user_verified, user_statuses_count,
            user_created_at, hashtags, user_protected, possibly_sensitive, id, timestamp_ms
        FROM {namespace}.raw_tweets
    """


def _authors_query(namespace: str, zone: str) -> str:
    city_keyword, city_name = map(quoted, HOME_CITY)
    return f"""
        SELECT user_id, user_screen_name, '@' || user_screen_name AS user_twitter_handle,
            {quoted(SITE_URL)} || user_screen_name AS handle_url,
            user_name, user_url, user_location, user_followers_count, user_favourites_count,
            IF(contains(lower(user_location), {city_keyword}), {city_name}, user_location)
                AS user_location_clean,
            user_verified, user_statuses_count, user_created_at, hashtags, user_protected,
            possibly_sensitive, coalesce(full_text, text) AS last_tweet, id,
            {_local_time_sql("timestamp_ms", zone)} AS timestamp_ms
        FROM (
            SELECT *,
                row_number() OVER (PARTITION BY user_id ORDER BY timestamp_ms DESC, id DESC) AS n
            FROM {namespace}.raw_tweets
            WHERE possibly_sensitive IS NULL OR NOT (possibly_sensitive OR {_is_official_sql()})
        )
        WHERE n = 1
    """


def _scheduled_arrivals_query(namespace: str, now: str, zone: str) -> str:
    epoch_day = f"floor(unix_seconds(from_utc_timestamp({now}, {zone})) / {DAY})"
    service_id = _case_sql(
        f"weekday(date_from_unix_date(int({epoch_day})))",
        enumerate(DEFAULT_SERVICES_BY_WEEKDAY),
    )
    return rf"""
        WITH calls AS (
            SELECT trip_id, stop_id, stop_sequence,
                to_utc_timestamp(timestamp_seconds({epoch_day} * {DAY}
                    + try_cast(substring(lpad(departure_time, 8, '0'), 1, 2) AS INT) * 3600
                    + try_cast(substring(departure_time, -5, 2) AS INT) * 60
                    + try_cast(substring(departure_time, -2, 2) AS INT)
                ), {zone}) AS scheduled_at_utc_time
            FROM {namespace}.raw_stop_times
            WHERE departure_time RLIKE r'\A([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z'
        ), trips AS (
            SELECT DISTINCT trip_id, route_id, direction_id, trip_headsign
            FROM {namespace}.raw_trips
            WHERE service_id = {service_id}
        ), stops AS (
            SELECT DISTINCT stop_id, stop_code, stop_name,
                stop_lon AS longitude, stop_lat AS latitude
            FROM {namespace}.raw_stops
        ), routes AS (
            SELECT DISTINCT route_id, route_short_name, route_long_name,
                {_case_sql("route_type", ROUTE_TYPES.items())} AS route_type
            FROM {namespace}.raw_routes
        )
        SELECT route_short_name, route_long_name, direction_id, trip_headsign, stop_code,
            stop_name, stop_sequence, scheduled_at_utc_time, longitude, latitude, route_type
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY route_short_name, direction_id, stop_code
                ORDER BY scheduled_at_utc_time, stop_sequence NULLS LAST, trip_headsign NULLS LAST,
                    route_long_name NULLS LAST, stop_name NULLS LAST, longitude NULLS LAST,
                    latitude NULLS LAST, route_type NULLS LAST) AS n
            FROM calls
            JOIN trips USING (trip_id) JOIN stops USING (stop_id) JOIN routes USING (route_id)
            WHERE scheduled_at_utc_time >= {now}
        )
        WHERE n = 1
        ORDER BY scheduled_at_utc_time DESC
    """


def _predicted_arrivals_query(namespace: str, now: str, predictions_table: str) -> str:
    return f"""
        SELECT id AS stop_id, route_id AS route_short_name, route_title AS route_long_name,
            stop_tag, stop_title AS stop_name, trip_tag, vehicle AS vehicle_number,
            arriving_on_epoch_time, published_epoch_time, arriving_in_minutes, arriving_in_seconds,
            tag, id, longitude, latitude, name
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY route_id, stop_tag
                ORDER BY arriving_on_epoch_time, published_epoch_time DESC, message_id) AS n
            FROM {namespace}.{predictions_table}
            WHERE arriving_on_epoch_time >= {now} AND branch = route_id
        )
        JOIN {namespace}.raw_next_vehicle_arrival_stops ON tag = stop_tag AND id IS NOT NULL
        WHERE n = 1
        ORDER BY published_epoch_time DESC
    """


def _delay_board_query(namespace: str, now: str, zone: str) -> str:
    delay = _minutes_between_sql("p.arriving_on_epoch_time", "s.scheduled_at_utc_time")
    return f"""
        SELECT p.route_short_name, p.stop_tag, s.stop_code, s.direction_id, p.stop_name,
            s.trip_headsign,
            {_local_time_sql("s.scheduled_at_utc_time", zone)} AS scheduled_at_local_time,
            {_local_time_sql("p.arriving_on_epoch_time", zone)} AS predicted_at_local_time,
            s.stop_sequence, {delay} AS delay_minutes,
            {_minutes_between_sql(now, "p.arriving_on_epoch_time")} AS arriving_in_minutes,
            s.latitude, s.longitude,
            {_local_time_sql("p.published_epoch_time", zone)} AS published_local_time,
            IF({delay} < {EARLY_BELOW}, 'early', IF({delay} < {DELAYED_FROM}, 'on-time', 'delayed'))
                AS delay_category
        FROM {namespace}.reporting_next_predicted_arrivals p
        JOIN {namespace}.reporting_next_scheduled_arrivals s
            ON s.route_short_name = p.route_short_name AND s.stop_code = p.stop_id
        ORDER BY route_short_name, direction_id NULLS LAST, stop_sequence NULLS LAST
    """


def _route_names_query(namespace: str) -> str:
    return f"""
        SELECT DISTINCT route_id, route_short_name, route_long_name FROM {namespace}.raw_routes
    """


def _route_stops_query(namespace: str) -> str:
    return f"""
        WITH served AS (
            SELECT DISTINCT route_id, stop_id
            FROM {namespace}.raw_stop_times
            JOIN (SELECT DISTINCT trip_id, route_id FROM {namespace}.raw_trips) USING (trip_id)
        ), stops AS (
            SELECT DISTINCT stop_id, stop_code, stop_name,
                {_flag_sql("wheelchair_boarding")} AS stop_wheelchair_boarding,
                stop_lon AS longitude, stop_lat AS latitude
            FROM {namespace}.raw_stops
        )
        SELECT DISTINCT route_short_name, route_long_name, stop_code, stop_name,
            stop_wheelchair_boarding, longitude, latitude
        FROM served JOIN stops USING (stop_id) JOIN ({_route_names_query(namespace)}) USING (route_id)
    """


def _route_trips_query(namespace: str) -> str:
    return f"""
        WITH calling AS (
            SELECT DISTINCT trip_id
            FROM {namespace}.raw_stop_times LEFT SEMI JOIN {namespace}.raw_stops USING (stop_id)
        )
        SELECT DISTINCT route_short_name, route_long_name, trip_id, trip_headsign,
            {_flag_sql("wheelchair_accessible")} AS trip_wheelchair_accessible,
            {_flag_sql("bikes_allowed")} AS trip_bikes_allowed
        FROM {namespace}.raw_trips
        LEFT SEMI JOIN calling USING (trip_id)
        JOIN ({_route_names_query(namespace)}) USING (route_id)
    """
