-- uses: clock_times
WITH calls AS (
    SELECT route_short_name, route_long_name, direction_id, trip_headsign, stop_code, stop_name,
        stop_sequence,
        timezone('America/Toronto', TIMESTAMP '2024-01-16' + to_seconds(seconds))
            AS scheduled_at_utc_time,
        stop_lon AS longitude, stop_lat AS latitude,
        CASE route_type WHEN '0' THEN 'streetcar' WHEN '1' THEN 'subway' WHEN '3' THEN 'bus' END
            AS route_type
    FROM trips
    JOIN stop_times USING (trip_id)
    JOIN stops USING (stop_id)
    JOIN routes USING (route_id)
    JOIN clock_times ON clock = departure_time
    WHERE service_id = '1' AND seconds < 86400
)
SELECT * FROM calls
WHERE scheduled_at_utc_time >= TIMESTAMPTZ '2024-01-16 17:00:00+00'
QUALIFY row_number() OVER (
    PARTITION BY route_short_name, direction_id, stop_code
    ORDER BY scheduled_at_utc_time, stop_sequence, trip_headsign, route_long_name, stop_name,
        longitude, latitude, route_type) = 1
