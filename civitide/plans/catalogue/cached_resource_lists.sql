-- uses: resolved_resources
SELECT site_name, parent_id,
    list({'ckan_id': id, 'url': r.url, 'format': lower(r.format)} ORDER BY visit)
        AS cached_resources,
    count(*)::INT AS copy_count
FROM resolved_resources c
WHERE is_copy AND NOT EXISTS (
    FROM resolved_resources p
    WHERE NOT p.is_copy AND p.site_name = c.site_name AND p.id = c.parent_id AND p.visit > c.visit)
GROUP BY ALL
