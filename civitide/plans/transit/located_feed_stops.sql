-- uses: stop_map_upsert
SELECT tag, radians(try_cast(latitude AS DOUBLE)) AS y, radians(try_cast(longitude AS DOUBLE)) AS x
FROM stop_map_upsert
WHERE regexp_full_match(latitude, '-?\d+(\.\d+)?') AND regexp_full_match(longitude, '-?\d+(\.\d+)?')
