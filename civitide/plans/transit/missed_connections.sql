-- uses: observed_stop_delays
WITH planned AS (
    SELECT a.stop_tag, a.route_short_name AS from_route, b.route_short_name AS to_route,
        epoch(b.scheduled_at) - epoch(a.scheduled_at) AS planned_gap,
        floor(epoch(b.observed_at)) - floor(epoch(a.observed_at)) AS observed_gap
    FROM observed_stop_delays a JOIN observed_stop_delays b ON a.stop_tag = b.stop_tag
    WHERE from_route <> to_route AND planned_gap BETWEEN 60 AND 1200
    QUALIFY row_number() OVER (
        PARTITION BY a.service_date, a.trip_id, a.stop_tag, to_route
        ORDER BY planned_gap, b.trip_id) = 1
)
SELECT stop_tag, from_route, to_route, count(*) AS connections,
    count(*) FILTER (observed_gap < 60) AS missed,
    avg(planned_gap) AS mean_planned_gap_seconds, avg(observed_gap) AS mean_observed_gap_seconds
FROM planned GROUP BY ALL
