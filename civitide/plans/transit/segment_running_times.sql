-- uses: observed_stop_delays
WITH traversals AS (
    SELECT route_short_name, lag(stop_tag) OVER trip AS from_stop_tag, stop_tag AS to_stop_tag,
        epoch(scheduled_at) - epoch(lag(scheduled_at) OVER trip) AS scheduled,
        (floor(epoch(observed_at)) - floor(epoch(lag(observed_at) OVER trip)))::BIGINT AS observed
    FROM observed_stop_delays
    WINDOW trip AS (PARTITION BY service_date, trip_id ORDER BY scheduled_at, stop_tag)
    QUALIFY from_stop_tag IS NOT NULL
)
SELECT route_short_name, from_stop_tag, to_stop_tag, count(*) AS traversals,
    avg(scheduled) AS mean_scheduled_seconds, avg(observed) AS mean_observed_seconds,
    list(observed ORDER BY observed)[(count(*) + 1) // 2] AS median_observed_seconds,
    list(observed ORDER BY observed)[(9 * count(*) + 9) // 10] AS p90_observed_seconds
FROM traversals GROUP BY ALL
