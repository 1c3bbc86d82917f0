-- uses: package_entities, resource_entities
WITH changes AS (
    SELECT *, coalesce((
        SELECT max(last_modified) FROM resource_entities
        WHERE package_qualified_name = p.qualified_name
    ), date_published) AS millis
    FROM package_entities p WHERE NOT is_retired
)
SELECT qualified_name, org_qualified_name, owner, refresh_rate, allowed_days,
    make_timestamptz(millis * 1000) AS last_changed,
    floor((epoch_ms(TIMESTAMPTZ '2024-01-16 17:00:00+00') - millis) / 86400000)::INT AS age_days
FROM changes
JOIN (VALUES
    ('daily', 1), ('weekly', 7), ('monthly', 31), ('quarterly', 92),
    ('annually', 366), ('yearly', 366)
) AS rates (refresh_rate, allowed_days) USING (refresh_rate)
WHERE age_days > allowed_days
