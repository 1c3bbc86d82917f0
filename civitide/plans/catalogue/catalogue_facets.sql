-- uses: package_entities, package_classifications, resource_entities
SELECT p.ckan_site_name, classification AS topic, format,
    count(DISTINCT p.qualified_name) AS packages,
    count(DISTINCT p.qualified_name) FILTER (is_retired) AS retired_packages
FROM package_entities p
LEFT JOIN package_classifications c ON c.qualified_name = p.qualified_name AND supertype = 'topic'
LEFT JOIN resource_entities r ON r.package_qualified_name = p.qualified_name
GROUP BY CUBE (p.ckan_site_name, classification, format)
HAVING packages > 0
    AND (p.ckan_site_name IS NOT NULL OR grouping(p.ckan_site_name) = 1)
    AND (classification IS NOT NULL OR grouping(classification) = 1)
    AND (format IS NOT NULL OR grouping(format) = 1)
