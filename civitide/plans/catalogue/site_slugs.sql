-- uses: cleaned_texts
SELECT site_name, replace(lower(clean), ' ', '-') AS slug
FROM (SELECT site_name FROM portal_packages UNION SELECT site_name FROM portal_replies)
JOIN cleaned_texts ON raw = site_name
