-- uses: newest_stop_times, newest_shapes
WITH points AS (
    SELECT 'stop_times' AS source, trip_id AS path_id, stop_sequence AS sequence_no,
        shape_dist_traveled AS km
    FROM newest_stop_times
    UNION ALL SELECT 'shapes', shape_id, shape_pt_sequence, shape_dist_traveled FROM newest_shapes
), positions AS (
    SELECT source, path_id, sequence_no, count(*) AS row_count, min(km) AS distance
    FROM points GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT km FROM points e
        WHERE e.source = p.source AND e.path_id = p.path_id AND e.sequence_no < p.sequence_no
            AND km IS NOT NULL
        ORDER BY e.sequence_no DESC, km DESC LIMIT 1
    ) AS previous_distance
    FROM positions p
)
SELECT source, path_id, sequence_no, problem, row_count, distance, previous_distance
FROM (
    SELECT *, 'missing_sequence' AS problem FROM compared WHERE sequence_no IS NULL
    UNION ALL
    SELECT *, 'repeated_sequence' FROM compared WHERE sequence_no IS NOT NULL AND row_count > 1
    UNION ALL
    SELECT *, 'distance_not_increasing' FROM compared WHERE distance <= previous_distance
)
