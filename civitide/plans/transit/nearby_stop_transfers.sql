-- uses: newest_stops
WITH points AS (
    SELECT stop_id, nullif(parent_station, '') AS station,
        radians(stop_lat::DOUBLE) AS y, radians(stop_lon::DOUBLE) AS x
    FROM newest_stops WHERE coalesce(location_type, 0) = 0
)
SELECT a.stop_id AS stop_id_a, b.stop_id AS stop_id_b,
    2 * 6371000 * asin(sqrt(
        pow(sin((b.y - a.y) / 2), 2) + cos(a.y) * cos(b.y) * pow(sin((b.x - a.x) / 2), 2)
    )) AS distance_metres,
    coalesce(a.station = b.station, false) AS same_station
FROM points a JOIN points b ON a.stop_id < b.stop_id
WHERE distance_metres <= 300
