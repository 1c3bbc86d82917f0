-- uses: post_table_upsert
WITH RECURSIVE threads AS (
    SELECT p.id, p.id AS root_id, 0 AS depth, p.in_reply_to_id IS NOT NULL AS root_is_reply
    FROM post_table_upsert p ANTI JOIN post_table_upsert parent ON parent.id = p.in_reply_to_id
    UNION ALL
    SELECT p.id, root_id, depth + 1, root_is_reply
    FROM threads t JOIN post_table_upsert p ON p.in_reply_to_id = t.id
)
SELECT id, root_id, depth, root_is_reply,
    nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS thread_size
FROM post_table_upsert LEFT JOIN threads USING (id)
