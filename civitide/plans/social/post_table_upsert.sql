-- uses: valid_posts
SELECT * EXCLUDE (seq_no, received_at)
FROM valid_posts
QUALIFY row_number() OVER (PARTITION BY id ORDER BY timestamp_ms DESC, seq_no DESC) = 1
