WITH extracts AS (
    SELECT extract_time, row_number() OVER (ORDER BY extract_time DESC) AS age
    FROM (SELECT DISTINCT extract_time FROM trips WHERE extract_time IS NOT NULL)
), calls AS (
    SELECT trip_id, extract_time, list_sort(list(DISTINCT json_array(
        arrival_time, departure_time, stop_id, stop_sequence, stop_headsign, pickup_type,
        drop_off_type, shape_dist_traveled)::VARCHAR)) AS calls
    FROM stop_times GROUP BY ALL
), versions AS (
    SELECT DISTINCT trip_id, age, coalesce(calls.calls, []) AS calls,
        json_array(route_id, service_id, trip_headsign, trip_short_name, direction_id, block_id,
            shape_id, wheelchair_accessible, bikes_allowed)::VARCHAR AS details
    FROM trips JOIN extracts USING (extract_time) LEFT JOIN calls USING (trip_id, extract_time)
)
SELECT trip_id,
    CASE WHEN o.age IS NULL THEN 'added' WHEN n.age IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    o.details <> n.details AS details_changed, o.calls <> n.calls AS calls_changed,
    coalesce(len(o.calls), 0) AS old_calls, coalesce(len(n.calls), 0) AS new_calls
FROM (FROM versions WHERE age = 2) o FULL JOIN (FROM versions WHERE age = 1) n USING (trip_id)
WHERE change <> 'changed' OR details_changed OR calls_changed
