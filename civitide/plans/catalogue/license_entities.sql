-- uses: judged_visits
SELECT license_id || '.' || slug AS qualified_name, license_id AS ckan_id,
    nullif(license_title, '') AS name, nullif(license_url, '') AS url,
    nullif(site_name, '') AS ckan_site_name
FROM judged_visits
WHERE reason IS NULL AND license_id <> ''
QUALIFY row_number() OVER (PARTITION BY license_id || '.' || slug ORDER BY seq_no DESC) = 1
