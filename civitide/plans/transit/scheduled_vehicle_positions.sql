-- uses: timed_calls, newest_trips, newest_shapes, active_services
WITH calls AS (
    SELECT trip_id, departs, shape_dist_traveled::DOUBLE AS km
    FROM timed_calls WHERE shape_dist_traveled IS NOT NULL
), vehicles AS (
    SELECT t.trip_id, route_id, shape_id,
        a.km + (b.km - a.km) * ((43200 - a.departs) / (b.departs - a.departs)) AS distance_km
    FROM newest_trips t
    JOIN active_services USING (service_id)
    JOIN calls a ON a.trip_id = t.trip_id AND a.departs <= 43200
    JOIN calls b ON b.trip_id = t.trip_id AND b.departs > 43200
    WHERE service_date = DATE '2024-01-16'
    QUALIFY row_number() OVER (
        PARTITION BY t.trip_id ORDER BY a.departs DESC, a.km DESC, b.departs, b.km) = 1
), points AS (
    SELECT shape_id, shape_dist_traveled::DOUBLE AS km, shape_pt_sequence AS n,
        shape_pt_lat::DOUBLE AS lat, shape_pt_lon::DOUBLE AS lon
    FROM newest_shapes WHERE COLUMNS(*) IS NOT NULL
)
SELECT trip_id, route_id, distance_km,
    a.lat + (b.lat - a.lat) * (distance_km - a.km) / (b.km - a.km) AS latitude,
    a.lon + (b.lon - a.lon) * (distance_km - a.km) / (b.km - a.km) AS longitude
FROM vehicles v
LEFT JOIN points a ON a.shape_id = v.shape_id AND a.km <= distance_km
LEFT JOIN points b ON b.shape_id = v.shape_id AND b.km > distance_km
QUALIFY row_number() OVER (
    PARTITION BY trip_id ORDER BY a.km DESC, a.n, a.lat, a.lon, b.km, b.n, b.lat, b.lon) = 1
