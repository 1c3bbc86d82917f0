-- uses: package_entities, license_entities, resource_entities
SELECT * FROM (
    SELECT entity_type, qualified_name, unnest(if(entity_type = 'ckan_site',
        [if(api_url IS NULL, 'api_url', NULL), if(site_url IS NULL, 'site_url', NULL)],
        [if(name IS NULL, 'name', NULL), if(title IS NULL, 'title', NULL),
            if(approval_status IS NULL, 'approval_status', NULL), if(state IS NULL, 'state', NULL)]
    )) AS attribute
    FROM catalogue_organizations_load
    UNION ALL
    SELECT 'ckan_package', qualified_name, unnest([if(title IS NULL, 'title', NULL),
        if(date_published IS NULL, 'date_published', NULL), if(url IS NULL, 'url', NULL)])
    FROM package_entities
    UNION ALL
    SELECT 'ckan_license', qualified_name, 'name' FROM license_entities WHERE name IS NULL
    UNION ALL
    SELECT entity_type, qualified_name, unnest([
        if(format IS NULL, 'format', NULL), if(last_modified IS NULL, 'last_modified', NULL)])
    FROM resource_entities
)
WHERE attribute IS NOT NULL
