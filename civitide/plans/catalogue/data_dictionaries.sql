-- uses: resource_entities, portal_answers, cleaned_texts
WITH latest AS (
    SELECT site_name, argument, result -> '$.fields[*]' AS fields
    FROM portal_answers WHERE endpoint = 'datastore_search'
    QUALIFY row_number() OVER (PARTITION BY site_name, argument ORDER BY seq_no DESC) = 1
), fields AS (
    SELECT site_name, argument, generate_subscripts(fields, 1) AS n, unnest(fields) AS f FROM latest
)
SELECT qualified_name, ckan_id, coalesce(list({
    'name': (f ->> 'id'),
    'description': if(raw <> '', clean, 'Belongs to ' || qualified_name),
    'data_type': (f ->> 'type')
} ORDER BY n) FILTER (n IS NOT NULL AND (f ->> 'id') IS DISTINCT FROM '_id'), []) AS data_dictionary
FROM resource_entities
LEFT JOIN fields ON site_name = ckan_site_name AND argument = ckan_id
LEFT JOIN cleaned_texts ON raw = (f ->> '$.info.notes')
WHERE datastore_active
GROUP BY qualified_name, ckan_id
