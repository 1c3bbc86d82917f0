-- uses: keyword_frequencies
SELECT replace(term, ' ', '_') AS tag, bool_or(is_topic) AS from_topics,
    bool_or(NOT is_topic) AS from_keywords
FROM (
    SELECT unnest(string_split(lower(topics), ',')) AS term, true AS is_topic
    FROM portal_packages WHERE contains(lower(site_name), 'toronto')
    UNION ALL SELECT keyword, false FROM keyword_frequencies
)
WHERE term <> ''
GROUP BY ALL
