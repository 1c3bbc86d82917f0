WITH split AS (
    SELECT file_name, extract_time,
        string_split_regex(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM schedule_files
    WHERE file_name IN ('agency.txt', 'calendar.txt', 'calendar_dates.txt')
), numbered AS (
    SELECT file_name, extract_time, generate_subscripts(lines, 1)::INT AS line_no,
        unnest(lines) AS line
    FROM split
), parsed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(f, '"([^"]|"")*"') THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM numbered
)
SELECT *, first(fields) OVER (PARTITION BY file_name, extract_time ORDER BY line_no) AS header
FROM parsed
