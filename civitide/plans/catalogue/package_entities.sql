-- uses: winning_visits, portal_times
SELECT qualified_name, org_qualified_name, package_name AS name, nullif(title, '') AS title,
    nullif(id, '') AS ckan_id, nullif(site_name, '') AS ckan_site_name, owner,
    if(owner_division <> '', owner_division, organization.name) AS owner_division,
    nullif(owner_email, '') AS owner_email, nullif(author, '') AS author,
    nullif(author_email, '') AS author_email,
    nullif(coalesce(maintainer, mantainer), '') AS maintainer,
    nullif(maintainer_email, '') AS maintainer_email,
    nullif(information_url, '') AS information_url,
    nullif(license_title, '') AS license_title,
    nullif(lower(coalesce(refresh_rate, update_frequency)), '') AS refresh_rate,
    millis AS date_published, coalesce(lower(is_retired) = 'true', false) AS is_retired,
    portal_url || CASE WHEN regexp_matches(org_qualified_name, 'toronto|ontario') THEN 'dataset/'
        WHEN contains(org_qualified_name, 'canada') THEN 'data/en/dataset/' END
        || v.name || '/' AS url
FROM winning_visits v
LEFT JOIN portal_times ON text = coalesce(date_published, metadata_created)
