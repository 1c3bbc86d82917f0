-- uses: judged_resources
-- The rule is applied to the verdicts again and again until none changes.
WITH RECURSIVE kept AS (
    SELECT *, r.id AS id, nullif(r.datastore_resource_id, '') AS pointer
    FROM judged_resources WHERE reason IS NULL
), verdicts (visit, is_copy) USING KEY (visit) AS (
    SELECT visit, false FROM kept
    UNION ALL
    SELECT c.visit, bool_or(NOT theirs.is_copy)
    FROM kept c
    JOIN kept p ON p.site_name = c.site_name AND p.id = c.pointer AND p.visit < c.visit
    JOIN recurring.verdicts theirs ON theirs.visit = p.visit
    JOIN recurring.verdicts own ON own.visit = c.visit
    WHERE EXISTS (FROM verdicts)
    GROUP BY c.visit, own.is_copy
    HAVING bool_or(NOT theirs.is_copy) <> own.is_copy
)
SELECT *, if(is_copy, pointer, NULL) AS parent_id FROM kept JOIN verdicts USING (visit)
