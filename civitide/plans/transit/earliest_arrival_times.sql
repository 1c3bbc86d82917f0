-- uses: timed_calls, newest_trips, newest_stops, newest_routes, active_services
WITH RECURSIVE calls AS (
    SELECT trip_id, route_id, stop_id, stop_sequence, arrives, departs
    FROM timed_calls
    JOIN newest_trips USING (trip_id)
    JOIN active_services USING (service_id)
    SEMI JOIN newest_stops USING (stop_id)
    WHERE service_date = DATE '2024-01-16'
        AND stop_sequence IS NOT NULL AND arrives IS NOT NULL AND departs IS NOT NULL
), hops AS (
    SELECT a.stop_id AS origin, a.departs, b.stop_id AS destination, b.arrives
    FROM calls a
    JOIN calls b
        ON b.trip_id = a.trip_id AND b.stop_sequence > a.stop_sequence AND b.arrives >= a.departs
), best (stop_id, arrival_seconds, rides) USING KEY (stop_id) AS (
    SELECT DISTINCT stop_id, 28800, 0
    FROM calls JOIN newest_routes USING (route_id) WHERE route_type = '1'
    UNION ALL
    SELECT destination, min(arrives), min(last.rides) + 1
    FROM best last
    JOIN hops ON origin = last.stop_id AND departs >= last.arrival_seconds
    LEFT JOIN recurring.best known ON known.stop_id = destination
    WHERE known.stop_id IS NULL OR arrives < known.arrival_seconds
    GROUP BY destination
)
SELECT * FROM best
