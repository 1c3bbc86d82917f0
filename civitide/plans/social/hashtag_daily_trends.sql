-- uses: post_table_upsert
WITH uses AS (
    SELECT id, user_id, timezone('America/Toronto', timestamp_ms)::DATE AS local_date,
        lower(trim(unnest(string_split(hashtags, ',')), ' ')) AS hashtag
    FROM post_table_upsert
), daily AS (
    SELECT local_date, hashtag, count(DISTINCT id) AS posts, count(DISTINCT user_id) AS authors
    FROM uses WHERE hashtag <> '' GROUP BY ALL
)
SELECT d.local_date, d.hashtag,
    (row_number() OVER (PARTITION BY d.local_date ORDER BY d.posts DESC, d.hashtag))::INT
        AS position,
    d.posts, d.authors, coalesce(e.posts, 0) AS previous_posts
FROM daily d LEFT JOIN daily e ON e.hashtag = d.hashtag AND e.local_date = d.local_date - 1
QUALIFY position <= 10
