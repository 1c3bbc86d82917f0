SELECT DISTINCT route_short_name, route_long_name, trip_id, trip_headsign,
    CASE wheelchair_accessible WHEN 1 THEN true WHEN 2 THEN false END AS trip_wheelchair_accessible,
    CASE bikes_allowed WHEN 1 THEN true WHEN 2 THEN false END AS trip_bikes_allowed
FROM trips JOIN routes USING (route_id)
WHERE trip_id IN (SELECT trip_id FROM stop_times JOIN stops USING (stop_id))
