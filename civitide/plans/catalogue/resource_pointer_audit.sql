-- uses: resolved_resources
SELECT r.seq_no, r.resource_pos, r.site_name, r.id AS resource_id, r.pointer AS source_id,
    CASE WHEN r.pointer = r.id THEN 'itself' WHEN count(source.visit) = 0 THEN 'unknown'
        WHEN bool_or(source.visit < r.visit) THEN 'a_copy' ELSE 'listed_later' END AS problem
FROM resolved_resources r
LEFT JOIN resolved_resources source ON source.site_name = r.site_name AND source.id = r.pointer
WHERE r.pointer IS NOT NULL AND NOT r.is_copy
GROUP BY r.seq_no, r.resource_pos, r.site_name, r.id, r.pointer
