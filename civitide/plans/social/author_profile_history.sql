-- uses: post_table_upsert
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp_ms, id) AS n,
        n - row_number() OVER (
            PARTITION BY user_id, user_screen_name, user_name, user_location, user_verified
            ORDER BY timestamp_ms, id) AS run
    FROM post_table_upsert
)
SELECT user_id, (row_number() OVER history)::INT AS version_no,
    user_screen_name, user_name, user_location, user_verified,
    min(timestamp_ms) AS valid_from, lead(min(timestamp_ms)) OVER history AS valid_to,
    count(*) AS posts
FROM runs
GROUP BY user_id, user_screen_name, user_name, user_location, user_verified, run
WINDOW history AS (PARTITION BY user_id ORDER BY min(n))
