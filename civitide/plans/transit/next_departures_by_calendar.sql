-- uses: timed_calls, newest_trips, newest_stops, newest_routes, active_services
SELECT route_id, direction_id, stop_id, route_short_name, stop_code, trip_id, service_date,
    timezone('America/Toronto', service_date + to_seconds(departs)) AS scheduled_at,
    (epoch(scheduled_at) - epoch(TIMESTAMPTZ '2024-01-16 05:30:00+00'))::BIGINT AS wait_seconds
FROM timed_calls
JOIN newest_trips USING (trip_id)
JOIN newest_stops USING (stop_id)
JOIN newest_routes USING (route_id)
JOIN active_services USING (service_id)
WHERE service_date IN (DATE '2024-01-15', DATE '2024-01-16') AND wait_seconds >= 0
QUALIFY row_number() OVER (
    PARTITION BY route_id, direction_id, stop_id ORDER BY scheduled_at, service_date, trip_id) = 1
