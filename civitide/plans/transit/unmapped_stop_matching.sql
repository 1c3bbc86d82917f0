-- uses: located_feed_stops, newest_stops
WITH unmapped AS (
    SELECT tag, if(id IS NULL, 'no_id', 'unknown_id') AS problem
    FROM stop_map_upsert ANTI JOIN newest_stops ON stop_code = id
), candidates AS (
    SELECT tag, stop_id, stop_code, 2 * 6371000 * asin(sqrt(
        pow(sin((radians(stop_lat) - y) / 2), 2)
        + cos(y) * cos(radians(stop_lat)) * pow(sin((radians(stop_lon) - x) / 2), 2)
    )) AS distance_metres
    FROM unmapped JOIN located_feed_stops USING (tag) JOIN newest_stops ON stop_code IS NOT NULL
    WHERE distance_metres <= 150
)
SELECT * FROM unmapped LEFT JOIN candidates USING (tag)
QUALIFY row_number() OVER (PARTITION BY tag ORDER BY distance_metres, stop_id) = 1
