-- uses: newest_shapes, newest_trips
WITH points AS (
    SELECT *, radians(shape_pt_lat::DOUBLE) AS y, radians(shape_pt_lon::DOUBLE) AS x,
        row_number() OVER (
            PARTITION BY shape_id ORDER BY shape_pt_sequence, shape_pt_lat, shape_pt_lon) AS n
    FROM newest_shapes
    WHERE shape_pt_lat IS NOT NULL AND shape_pt_lon IS NOT NULL AND shape_pt_sequence IS NOT NULL
)
SELECT b.shape_id, list({'lat': b.shape_pt_lat, 'lon': b.shape_pt_lon} ORDER BY b.n) AS path,
    count(*)::INT AS point_count,
    coalesce(sum(2 * 6371000 * asin(sqrt(
        pow(sin((b.y - a.y) / 2), 2) + cos(a.y) * cos(b.y) * pow(sin((b.x - a.x) / 2), 2)
    ))), 0) AS length_metres,
    (SELECT count(*) FROM newest_trips WHERE shape_id = b.shape_id) AS trip_count
FROM points b LEFT JOIN points a ON a.shape_id = b.shape_id AND a.n = b.n - 1
GROUP BY b.shape_id
