-- uses: timed_calls
WITH placed AS (
    SELECT trip_id, stop_sequence, stop_id, departs::DOUBLE AS t, shape_dist_traveled::DOUBLE AS km
    FROM timed_calls
    WHERE stop_sequence IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY trip_id, stop_sequence) = 1
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS n FROM placed
), timed AS (
    SELECT * FROM ranked WHERE t IS NOT NULL
)
SELECT c.trip_id, c.stop_sequence, c.stop_id,
    coalesce(c.t, a.t + (b.t - a.t) * if(
        a.km < c.km AND c.km < b.km, (c.km - a.km) / (b.km - a.km), (c.n - a.n) / (b.n - a.n)
    )) AS departure_seconds,
    CASE WHEN c.t IS NOT NULL THEN 'given' WHEN a.t IS NULL OR b.t IS NULL THEN 'none'
        WHEN a.km < c.km AND c.km < b.km THEN 'distance' ELSE 'position' END AS basis
FROM ranked c
ASOF LEFT JOIN timed a ON a.trip_id = c.trip_id AND c.n > a.n
ASOF LEFT JOIN timed b ON b.trip_id = c.trip_id AND c.n < b.n
