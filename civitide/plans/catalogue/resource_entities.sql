-- uses: resolved_resources, portal_times
SELECT if(is_datastore, 'ckan_datastore_resource', 'ckan_resource') AS entity_type,
    r.name || '.' || package_qualified_name AS qualified_name, package_qualified_name, r.name,
    nullif(id, '') AS ckan_id, nullif(site_name, '') AS ckan_site_name, owner,
    'Belongs to ' || package_name AS description,
    if(is_datastore, 'datastore', nullif(lower(r.format), '')) AS format, r.url,
    is_datastore AS datastore_active, millis AS last_modified
FROM resolved_resources
LEFT JOIN portal_times ON text = coalesce(r.last_modified, r.created)
WHERE NOT is_copy
QUALIFY row_number() OVER (PARTITION BY entity_type, qualified_name ORDER BY visit DESC) = 1
