-- uses: package_entities, package_descriptions, license_entities, resource_entities
SELECT entity_type, qualified_name, name, ckan_site_name, NULL::VARCHAR AS ckan_id, owner,
    description, parent_qualified_name
FROM catalogue_organizations_load
UNION ALL
SELECT 'ckan_package', qualified_name, name, ckan_site_name, ckan_id, owner, description,
    org_qualified_name
FROM package_entities JOIN package_descriptions USING (qualified_name)
UNION ALL
SELECT 'ckan_license', qualified_name, name, ckan_site_name, ckan_id, NULL, NULL, NULL
FROM license_entities
UNION ALL
SELECT entity_type, qualified_name, name, ckan_site_name, ckan_id, owner, description,
    package_qualified_name
FROM resource_entities
