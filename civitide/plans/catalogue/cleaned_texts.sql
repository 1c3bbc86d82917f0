-- uses: portal_answers
SELECT raw, trim(regexp_replace(regexp_replace(replace(replace(raw, '/n', ' '), '/r', ' '),
    '[^\pL\pN ./\[\]:(),;{}\-_=+$%*]', '', 'g'), ' +', ' ', 'g'), ' ') AS clean
FROM (
    SELECT unnest([site_name, notes, excerpt, limitations]) AS raw FROM portal_packages
    UNION SELECT site_name FROM portal_replies
    UNION SELECT unnest(result ->> '$.fields[*].info.notes') FROM portal_answers
)
