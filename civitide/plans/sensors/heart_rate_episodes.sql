-- uses: stream_heartbeat_series
WITH marked AS (
    SELECT userID AS user_id, eventTimestamp AS t, value,
        lag(value) OVER series < 120 OR epoch_ms(t) - epoch_ms(lag(t) OVER series) > 300000
            AS breaks
    FROM stream_heartbeat_series
    WINDOW series AS (PARTITION BY userID ORDER BY eventTimestamp)
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY user_id ORDER BY t) AS n FROM marked
)
SELECT user_id, min(t) AS started_at, max(t) AS ended_at, count(*) AS samples,
    max(value) AS peak_rate, avg(value) AS mean_rate
FROM numbered
WHERE value >= 120
GROUP BY user_id, n
HAVING epoch_ms(ended_at) - epoch_ms(started_at) >= 600000
