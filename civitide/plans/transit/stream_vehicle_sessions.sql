-- uses: valid_predictions
WITH gaps AS (
    SELECT vehicle, trip_tag, published_epoch_time AS seen_at,
        epoch_ms(seen_at) - epoch_ms(lag(seen_at) OVER (PARTITION BY vehicle ORDER BY seen_at))
            AS gap
    FROM valid_predictions
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1200000) OVER (PARTITION BY vehicle ORDER BY seen_at) AS n
    FROM gaps
)
SELECT vehicle, min(seen_at) AS session_start, max(seen_at) AS session_end,
    count(DISTINCT seen_at) AS reports, count(DISTINCT trip_tag) AS trips
FROM numbered GROUP BY vehicle, n
