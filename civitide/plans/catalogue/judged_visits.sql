-- uses: catalogue_organizations_load
SELECT *, if(name = id, title, name) AS package_name,
    organization.name || '.' || slug AS org_qualified_name,
    package_name || '.' || org_qualified_name AS qualified_name,
    if(owner_email <> '', owner_email, 'data-steward') AS owner,
    CASE WHEN coalesce(organization.name, '') = '' THEN 'no_organization'
        WHEN organization.name || '.' || slug NOT IN (
            SELECT o.qualified_name FROM catalogue_organizations_load o
            WHERE entity_type = 'ckan_organization') THEN 'unknown_organization'
        WHEN coalesce(package_name, '') = '' THEN 'no_name' END AS reason
FROM portal_packages JOIN site_slugs USING (site_name)
