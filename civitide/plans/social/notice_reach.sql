-- uses: post_table_upsert
SELECT id, timestamp_ms AS posted_at,
    (SELECT count(*) FROM post_table_upsert WHERE retweet_of_id = n.id) AS retweets,
    (SELECT count(*) FROM post_table_upsert WHERE in_reply_to_id = n.id) AS replies,
    (SELECT count(DISTINCT user_id) FROM post_table_upsert WHERE retweet_of_id = n.id)
        AS retweeters,
    (SELECT coalesce(sum(followers), 0)::BIGINT FROM (
        SELECT max(user_followers_count) AS followers
        FROM post_table_upsert WHERE retweet_of_id = n.id GROUP BY user_id
    )) AS follower_reach,
    (SELECT epoch_ms(min(timestamp_ms)) FROM post_table_upsert WHERE retweet_of_id = n.id)
        - epoch_ms(n.timestamp_ms) AS first_retweet_millis
FROM post_table_upsert n
WHERE user_screen_name = 'TTCnotices' AND retweet_of_id IS NULL
