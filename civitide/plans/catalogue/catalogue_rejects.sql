-- uses: judged_visits, judged_resources
SELECT seq_no, -1 AS resource_pos, site_name, id AS ckan_id, reason
FROM judged_visits WHERE reason IS NOT NULL
UNION ALL
SELECT seq_no, resource_pos, site_name, r.id, reason FROM judged_resources WHERE reason IS NOT NULL
