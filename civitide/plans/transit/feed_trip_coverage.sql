-- uses: observed_stop_delays, newest_trips, active_services
SELECT s.service_date, route_id, count(DISTINCT t.trip_id) AS scheduled_trips,
    count(DISTINCT o.trip_id) AS tracked_trips, tracked_trips / scheduled_trips AS coverage
FROM newest_trips t
JOIN active_services s USING (service_id)
LEFT JOIN observed_stop_delays o ON o.service_date = s.service_date AND o.trip_id = t.trip_id
WHERE route_id IS NOT NULL AND s.service_date IN (SELECT service_date FROM observed_stop_delays)
GROUP BY s.service_date, route_id
