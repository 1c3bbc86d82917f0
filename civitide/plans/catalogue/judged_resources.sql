-- uses: judged_visits
SELECT *, coalesce(regexp_full_match(lower(r.datastore_active), '\s*true\s*'), false)
    AS is_datastore,
    row_number() OVER (ORDER BY seq_no, is_datastore DESC, resource_pos) AS visit,
    CASE WHEN coalesce(r.name, '') = '' THEN 'no_name'
        WHEN coalesce(r.url, '') = '' THEN 'no_url' END AS reason
FROM (
    SELECT seq_no, site_name, owner, package_name, qualified_name AS package_qualified_name,
        (generate_subscripts(resources, 1) - 1)::INT AS resource_pos, unnest(resources) AS r
    FROM judged_visits WHERE reason IS NULL
)
