-- uses: newest_stop_times, newest_trips, newest_routes, station_attribute_inheritance
WITH calls AS (
    SELECT route_id, trip_id, stop_id, coalesce(wheelchair_accessible = 1, false) AS easy_trip,
        wheelchair_boarding = 1 AS easy_stop
    FROM newest_stop_times
    JOIN newest_trips USING (trip_id)
    JOIN station_attribute_inheritance USING (stop_id)
)
SELECT route_id, route_short_name,
    count(DISTINCT trip_id) AS trips,
    count(DISTINCT trip_id) FILTER (easy_trip) AS accessible_trips,
    count(DISTINCT stop_id) AS stops,
    count(DISTINCT stop_id) FILTER (easy_stop) AS accessible_stops,
    count(trip_id) AS calls, avg((easy_trip AND easy_stop)::INT) AS step_free_share
FROM newest_routes LEFT JOIN calls USING (route_id)
GROUP BY ALL
