-- uses: resolved_resources
SELECT seq_no, resource_pos, site_name, id AS resource_id, is_datastore, is_copy, parent_id
FROM resolved_resources
