-- uses: valid_predictions, valid_posts, weather_flatten, heartbeat_samples
WITH messages AS (
    SELECT 'arrivals' AS topic, seq_no, received_at FROM arrival_messages
    UNION ALL SELECT 'posts', seq_no, received_at FROM posts
    UNION ALL SELECT topic, seq_no, received_at
    FROM sensor_messages WHERE topic IN ('weather', 'heart_rate')
), written AS (
    SELECT 'arrivals' AS topic, seq_no FROM valid_predictions
    UNION ALL SELECT 'posts', seq_no FROM valid_posts
    UNION ALL SELECT 'weather', seq_no FROM weather_flatten
    UNION ALL SELECT 'heart_rate', seq_no FROM heartbeat_samples
)
SELECT topic, timezone('UTC', received_at)::DATE AS received_date,
    count(DISTINCT m.seq_no) AS messages, count(w.seq_no) AS rows_written,
    count(*) FILTER (w.seq_no IS NULL) AS quarantined
FROM messages m LEFT JOIN written w USING (topic, seq_no)
GROUP BY ALL
