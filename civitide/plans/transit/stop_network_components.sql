-- uses: newest_stops, newest_stop_times
WITH RECURSIVE calls AS (
    SELECT DISTINCT trip_id, stop_id FROM newest_stop_times SEMI JOIN newest_stops USING (stop_id)
), parents AS (
    SELECT s.stop_id AS a, p.stop_id AS b
    FROM newest_stops s JOIN newest_stops p ON p.stop_id = s.parent_station
), links AS (
    SELECT x.stop_id AS a, y.stop_id AS b FROM calls x JOIN calls y USING (trip_id)
    UNION SELECT a, b FROM parents
    UNION SELECT b, a FROM parents
), reached AS (
    SELECT stop_id AS start, stop_id FROM newest_stops ANTI JOIN links ON a = stop_id AND b < a
    UNION SELECT start, b FROM reached JOIN links ON a = stop_id AND b > start
)
SELECT stop_id, min(start) AS component_id,
    count(*) OVER (PARTITION BY min(start)) AS component_size
FROM reached GROUP BY stop_id
