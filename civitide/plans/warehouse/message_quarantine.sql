WITH fields AS (
    SELECT 'arrival_messages' AS feed, seq_no, field, absent
    FROM (SELECT seq_no, COLUMNS(* EXCLUDE (seq_no, received_at)) IS NULL FROM arrival_messages)
    UNPIVOT (absent FOR field IN (COLUMNS(* EXCLUDE (seq_no))))
    UNION ALL
    SELECT 'posts', seq_no, field, absent
    FROM (
        SELECT seq_no, COLUMNS(* EXCLUDE (
            seq_no, received_at, full_text, possibly_sensitive, hashtags, user_location, user_url,
            user_description, user_translator_type, retweet_of_id, in_reply_to_id,
            in_reply_to_screen_name, in_reply_to_user_id)) IS NULL
        FROM posts
    )
    UNPIVOT (absent FOR field IN (COLUMNS(* EXCLUDE (seq_no))))
)
SELECT feed, seq_no, field, 'missing' AS problem FROM fields WHERE absent
UNION ALL SELECT 'arrival_messages', seq_no, 'arriving_on_epoch_time', 'malformed'
FROM arrival_messages WHERE arriving_on_epoch_time NOT BETWEEN 0 AND 9999999999999
UNION ALL SELECT 'arrival_messages', seq_no, 'published_epoch_time', 'malformed'
FROM arrival_messages WHERE published_epoch_time NOT BETWEEN 0 AND 9999999999999
UNION ALL SELECT 'posts', seq_no, 'timestamp_ms', 'malformed'
FROM posts WHERE NOT regexp_full_match(timestamp_ms, '[0-9]{1,13}')
