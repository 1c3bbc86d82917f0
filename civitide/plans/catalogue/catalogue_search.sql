-- uses: package_entities, package_descriptions
WITH documents AS (
    SELECT qualified_name,
        regexp_extract_all(lower(concat(title, ' ', notes)), '[\pL\pN]+') AS tokens,
        count(*) OVER () AS size, avg(len(tokens)) OVER () AS mean_length
    FROM package_entities JOIN package_descriptions USING (qualified_name)
), terms AS (
    SELECT search, unnest(string_split(search, ' ')) AS term
    FROM (VALUES ('bus ridership'), ('hospitals testing'), ('annual budget audits')) AS s (search)
), hits AS (
    SELECT *, len([t FOR t IN tokens IF t = term]) AS f,
        count(*) OVER (PARTITION BY search, term) AS n
    FROM documents JOIN terms ON list_contains(tokens, term)
), scores AS (
    SELECT search, qualified_name, sum(ln(1 + (size - n + 0.5) / (n + 0.5))
        * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(tokens) / mean_length))) AS score
    FROM hits GROUP BY ALL
)
SELECT search, (row_number() OVER (
        PARTITION BY search ORDER BY round(score, 9) DESC, qualified_name))::INT AS position,
    qualified_name, score
FROM scores
QUALIFY position <= 20
