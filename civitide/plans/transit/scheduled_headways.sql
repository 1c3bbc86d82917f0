-- uses: timed_calls, newest_trips
WITH times AS (
    SELECT DISTINCT route_id, service_id, direction_id, stop_id, departs
    FROM timed_calls JOIN newest_trips USING (trip_id)
    WHERE departs IS NOT NULL
), gaps AS (
    SELECT *, departs - lag(departs) OVER (
        PARTITION BY route_id, service_id, direction_id, stop_id ORDER BY departs) AS gap
    FROM times
)
SELECT route_id, service_id, direction_id, stop_id, count(*) AS departures,
    min(departs) AS first_seconds, max(departs) AS last_seconds,
    avg(gap) AS mean_headway_seconds, max(gap) AS max_headway_seconds,
    sum(pow(gap, 2)) / (2 * sum(gap)) AS expected_wait_seconds
FROM gaps GROUP BY ALL
