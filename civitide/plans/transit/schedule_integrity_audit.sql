-- uses: newest_stop_times, newest_trips, newest_stops, newest_routes, newest_shapes
-- uses: active_services
SELECT rule, offending_id, count(*) AS row_count
FROM (
    SELECT 'unknown_trip' AS rule, trip_id AS offending_id
    FROM newest_stop_times ANTI JOIN newest_trips USING (trip_id)
    UNION ALL SELECT 'unknown_stop', stop_id
    FROM newest_stop_times ANTI JOIN newest_stops USING (stop_id)
    UNION ALL SELECT 'unknown_route', route_id
    FROM newest_trips ANTI JOIN newest_routes USING (route_id)
    UNION ALL SELECT 'service_never_runs', service_id
    FROM newest_trips ANTI JOIN active_services USING (service_id)
    UNION ALL SELECT 'unknown_shape', shape_id
    FROM newest_trips ANTI JOIN newest_shapes USING (shape_id) WHERE shape_id <> ''
    UNION ALL SELECT 'unknown_parent', s.parent_station
    FROM newest_stops s ANTI JOIN newest_stops p ON p.stop_id = s.parent_station
    WHERE s.parent_station <> ''
    UNION ALL SELECT 'unknown_agency', agency_id
    FROM newest_routes
    ANTI JOIN newest_calendar_lines ON file_name = 'agency.txt' AND record_id = agency_id
    WHERE agency_id <> ''
    UNION ALL SELECT 'trip_without_calls', trip_id
    FROM newest_trips ANTI JOIN newest_stop_times USING (trip_id)
    UNION ALL SELECT 'route_without_trips', route_id
    FROM newest_routes ANTI JOIN newest_trips USING (route_id)
)
GROUP BY ALL
