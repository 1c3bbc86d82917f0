SELECT DISTINCT route_short_name, route_long_name, stop_code, stop_name,
    CASE wheelchair_boarding WHEN 1 THEN true WHEN 2 THEN false END AS stop_wheelchair_boarding,
    stop_lon AS longitude, stop_lat AS latitude
FROM trips JOIN stop_times USING (trip_id) JOIN stops USING (stop_id) JOIN routes USING (route_id)
