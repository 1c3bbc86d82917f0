-- uses: message_quarantine
SELECT * REPLACE (
    make_timestamptz(try(timestamp_ms::BIGINT * 1000)) AS timestamp_ms,
    in_reply_to_user_id::VARCHAR AS in_reply_to_user_id)
FROM posts
WHERE seq_no NOT IN (SELECT seq_no FROM message_quarantine WHERE feed = 'posts')
