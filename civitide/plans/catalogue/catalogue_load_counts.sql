-- uses: site_slugs, judged_visits, resource_cache_resolution
SELECT site_name,
    (SELECT count(*) FROM judged_visits WHERE site_name = s.site_name) AS packages_seen,
    (SELECT count(*) FROM judged_visits WHERE site_name = s.site_name AND reason IS NULL)
        AS packages_loaded,
    (SELECT count(DISTINCT resource_id) FROM resource_cache_resolution
        WHERE site_name = s.site_name AND NOT is_copy) AS resources_loaded,
    (SELECT count(*) FROM resource_cache_resolution WHERE site_name = s.site_name AND is_copy)
        AS cached_copies
FROM site_slugs s
