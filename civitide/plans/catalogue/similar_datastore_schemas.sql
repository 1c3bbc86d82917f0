-- uses: data_dictionaries
WITH sets AS (
    SELECT qualified_name, list_distinct([lower(f.name) FOR f IN data_dictionary]) AS names
    FROM data_dictionaries
)
SELECT a.qualified_name AS qualified_name_a, b.qualified_name AS qualified_name_b,
    len(list_intersect(a.names, b.names))::INT AS shared_columns,
    shared_columns / (len(a.names) + len(b.names) - shared_columns) AS similarity
FROM sets a JOIN sets b ON a.qualified_name < b.qualified_name
WHERE shared_columns > 0 AND similarity >= 0.8
