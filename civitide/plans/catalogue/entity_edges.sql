-- uses: catalogue_load, winning_visits
SELECT relationship, src_type, parent_qualified_name AS src_qn, dst_type, qualified_name AS dst_qn
FROM catalogue_load
JOIN (VALUES
    ('ckan_site_to_organizations', 'ckan_site', 'ckan_organization'),
    ('ckan_organization_to_packages', 'ckan_organization', 'ckan_package'),
    ('ckan_package_to_resources', 'ckan_package', 'ckan_resource'),
    ('ckan_package_to_datastore_resources', 'ckan_package', 'ckan_datastore_resource')
) AS kinds (relationship, src_type, dst_type) ON dst_type = entity_type
UNION ALL
SELECT 'ckan_package_to_license', 'ckan_package', qualified_name, 'ckan_license',
    license_id || '.' || slug
FROM winning_visits WHERE license_id <> ''
