-- uses: observed_stop_delays, stop_map_upsert, timed_calls, active_services
-- uses: newest_trips, newest_stops
WITH seen AS (
    SELECT service_date, trip_id, id AS stop_code, min(route_short_name) AS route_short_name,
        min(floor(epoch(observed_at))) AS observed
    FROM observed_stop_delays JOIN stop_map_upsert ON tag = stop_tag GROUP BY ALL
), offsets AS (
    SELECT trip_id, stop_code, min(arrives) AS scheduled
    FROM timed_calls JOIN newest_stops USING (stop_id) WHERE arrives IS NOT NULL GROUP BY ALL
), due AS (
    SELECT service_date, trip_id, stop_code FROM seen
    UNION SELECT service_date, trip_id, stop_code
    FROM offsets JOIN newest_trips USING (trip_id) JOIN active_services USING (service_id)
), calls AS (
    SELECT *, count(*) FILTER (observed IS NULL) OVER (
        PARTITION BY service_date, route_id, direction_id, stop_code
        ORDER BY scheduled, trip_id) AS series
    FROM due
    JOIN offsets USING (trip_id, stop_code)
    JOIN newest_trips USING (trip_id)
    LEFT JOIN seen USING (service_date, trip_id, stop_code)
), gaps AS (
    SELECT route_short_name, service_date,
        scheduled - lag(scheduled) OVER (run ORDER BY scheduled) AS planned,
        observed - lag(observed) OVER (run ORDER BY observed) AS actual
    FROM calls WHERE observed IS NOT NULL
    WINDOW run AS (
        PARTITION BY service_date, route_id, direction_id, stop_code, series, route_short_name)
)
SELECT route_short_name, service_date, count(actual) AS gaps,
    sum(pow(planned, 2)) / nullif(2 * sum(planned), 0) AS scheduled_wait_seconds,
    sum(pow(actual, 2)) / nullif(2 * sum(actual), 0) AS observed_wait_seconds,
    observed_wait_seconds - scheduled_wait_seconds AS excess_wait_seconds
FROM gaps GROUP BY route_short_name, service_date HAVING count(actual) > 0
