-- uses: valid_posts
WITH versions AS (
    SELECT id, in_reply_to_id, epoch_ms(timestamp_ms) AS millis,
        user_screen_name IN ('TTCnotices', 'TTChelps', 'TTCNewsroom', 'TTCplanning') AS official
    FROM valid_posts
)
SELECT p.id AS post_id, r.id AS reply_id, min(r.millis - p.millis) AS response_millis
FROM versions p JOIN versions r ON r.in_reply_to_id = p.id
WHERE r.official AND NOT p.official AND r.millis - p.millis BETWEEN 0 AND 7200000
GROUP BY ALL
