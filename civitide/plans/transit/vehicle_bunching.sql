-- uses: observed_stop_delays
SELECT service_date, trip_id, stop_tag, route_short_name, dir_tag,
    lag(trip_id) OVER line AS previous_trip_id,
    (floor(epoch(observed_at)) - floor(epoch(lag(observed_at) OVER line)))::BIGINT
        AS observed_gap_seconds,
    (epoch(scheduled_at) - epoch(lag(scheduled_at) OVER line))::BIGINT AS scheduled_gap_seconds,
    4 * observed_gap_seconds < abs(scheduled_gap_seconds) AS is_bunched
FROM observed_stop_delays
WINDOW line AS (
    PARTITION BY service_date, route_short_name, dir_tag, stop_tag ORDER BY observed_at, trip_id)
QUALIFY previous_trip_id IS NOT NULL
