SELECT tag, id, longitude, latitude, name
FROM stop_map
WHERE tag IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tag ORDER BY seq_no DESC) = 1
