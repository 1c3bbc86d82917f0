-- uses: portal_answers, site_slugs
WITH listed AS (
    SELECT site_name, unnest(result ->> '$[*]') AS argument
    FROM portal_answers WHERE endpoint = 'organization_list'
), candidates AS (
    SELECT seq_no, site_name, 'ckan_site' AS entity_type, slug || '@external' AS qualified_name,
        site_name AS name, api_url, site_url, portal_url
    FROM portal_replies JOIN site_slugs USING (site_name)
    UNION ALL BY NAME
    SELECT seq_no, site_name, 'ckan_organization' AS entity_type,
        (result ->> 'name') || '.' || slug AS qualified_name,
        result ->> 'display_name' AS name, result ->> 'display_name' AS title,
        'Organization belongs to ' || site_name AS description,
        slug || '@external' AS parent_qualified_name,
        result ->> 'approval_status' AS approval_status, result ->> 'state' AS state
    FROM portal_answers
    JOIN site_slugs USING (site_name)
    SEMI JOIN listed USING (site_name, argument)
    WHERE endpoint = 'organization_show' AND (result ->> 'name') <> ''
)
SELECT nullif(COLUMNS(*), '')
FROM (
    SELECT entity_type, qualified_name, name, site_name AS ckan_site_name, 'data-steward' AS owner,
        description, parent_qualified_name, api_url, site_url, portal_url, title, approval_status,
        state
    FROM candidates
    QUALIFY row_number() OVER (PARTITION BY entity_type, qualified_name ORDER BY seq_no) = 1
)
