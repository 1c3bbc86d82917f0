SELECT if(regexp_matches(word, 'health|covid'), 'health', word) AS keyword, count(*) AS occurrences
FROM (
    SELECT lower(unnest(keywords.en)) AS word
    FROM portal_packages WHERE contains(lower(site_name), 'ontario')
)
WHERE word IS NOT NULL
GROUP BY ALL
HAVING occurrences > 5
