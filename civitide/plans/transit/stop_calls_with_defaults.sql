-- uses: newest_stop_times, newest_trips, newest_stops, newest_routes
SELECT trip_id, stop_sequence, stop_id, stop_code, stop_name, route_id, route_short_name,
    service_id, direction_id, arrival_time, departure_time,
    if(stop_headsign <> '', stop_headsign, trip_headsign) AS headsign,
    if(pickup_type <> '', pickup_type, '0') AS pickup_type,
    if(drop_off_type <> '', drop_off_type, '0') AS drop_off_type,
    if(route_color <> '', route_color, 'FFFFFF') AS route_color,
    if(route_text_color <> '', route_text_color, '000000') AS route_text_color
FROM newest_stop_times
JOIN newest_trips USING (trip_id)
JOIN newest_stops USING (stop_id)
JOIN newest_routes USING (route_id)
