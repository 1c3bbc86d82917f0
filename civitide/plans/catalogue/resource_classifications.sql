-- uses: resource_entities, package_classifications
SELECT entity_type, r.qualified_name, classification, supertype, package_qualified_name,
    true AS inherited
FROM resource_entities r
JOIN package_classifications c ON c.qualified_name = package_qualified_name
