-- uses: winning_visits, package_entities, tag_vocabulary
WITH candidates AS (
    SELECT qualified_name, unnest(string_split(lower(topics), ',')) AS term FROM winning_visits
    UNION ALL
    SELECT qualified_name, if(regexp_matches(word, 'health|covid'), 'health', word)
    FROM (SELECT qualified_name, lower(unnest(keywords.en)) AS word FROM winning_visits)
), tagged AS (
    SELECT qualified_name, tag, is_retired
    FROM candidates
    JOIN tag_vocabulary ON tag = replace(term, ' ', '_')
    JOIN package_entities USING (qualified_name)
)
SELECT qualified_name, tag AS classification, 'topic' AS supertype FROM tagged
UNION SELECT qualified_name, if(is_retired, 'RETIRED', 'ACTIVE'), 'status' FROM tagged
UNION SELECT qualified_name, 'EXTERNAL', NULL FROM tagged
