SELECT text, floor(epoch(if(regexp_matches(text, ':.*[Z+-]'),
    timezone('UTC', try_cast(text AS TIMESTAMPTZ)),
        try_cast(text AS TIMESTAMP))))::BIGINT * 1000 AS millis
FROM (
    SELECT DISTINCT unnest(list_concat([date_published, metadata_created],
        [r.last_modified FOR r IN resources], [r.created FOR r IN resources])) AS text
    FROM portal_packages
)
WHERE regexp_matches(text, '^\d{4}-\d\d-\d\d($|[T ]\d\d:\d\d)')
