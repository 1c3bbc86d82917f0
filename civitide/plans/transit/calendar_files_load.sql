-- uses: schedule_file_lines
WITH bound AS (
    SELECT *, map(header, [nullif(f, '') FOR f IN list_resize(fields, len(header))]) AS field
    FROM schedule_file_lines
    WHERE line_no > 1 AND line <> ''
), typed AS (
    SELECT *,
        [field[d] FOR d IN
            ['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday']
            IF field[d] IN ('0', '1')] AS flags,
        [CASE WHEN regexp_full_match(field[d], '\d{8}|\d{4}-\d\d-\d\d')
            THEN try_strptime(replace(field[d], '-', ''), '%Y%m%d')::DATE END
            FOR d IN ['start_date', 'end_date', 'date']] AS dates
    FROM bound
)
SELECT file_name, extract_time, line_no,
    field[if(file_name = 'agency.txt', 'agency_id', 'service_id')] AS record_id,
    CASE WHEN len(flags) = 7 THEN array_to_string(flags, '') END AS weekdays,
    dates[1] AS start_date, dates[2] AS end_date, dates[3] AS exception_date,
    CASE field['exception_type'] WHEN '1' THEN 1 WHEN '2' THEN 2 END AS exception_type,
    field['agency_name'] AS agency_name, field['agency_timezone'] AS agency_timezone,
    len(fields) = len(header) AND record_id IS NOT NULL AND CASE file_name
        WHEN 'agency.txt' THEN agency_name IS NOT NULL AND agency_timezone IS NOT NULL
        WHEN 'calendar.txt'
            THEN weekdays IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
        ELSE exception_date IS NOT NULL AND exception_type IS NOT NULL
    END AS is_valid
FROM typed
