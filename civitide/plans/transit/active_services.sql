-- uses: newest_calendar_lines
WITH days AS (
    SELECT record_id, weekdays,
        start_date + unnest(range(end_date - start_date + 1))::INT AS service_date
    FROM newest_calendar_lines WHERE file_name = 'calendar.txt'
), weekly AS (
    SELECT service_date, record_id AS service_id
        FROM days WHERE weekdays[isodow(service_date)] = '1'
), exceptions AS (
    SELECT * FROM newest_calendar_lines WHERE file_name = 'calendar_dates.txt'
), running AS (
    SELECT * FROM weekly
    UNION SELECT exception_date, record_id FROM exceptions WHERE exception_type = 1
    EXCEPT SELECT exception_date, record_id FROM exceptions WHERE exception_type = 2
)
SELECT *, NOT EXISTS (
    FROM weekly w WHERE w.service_date = r.service_date AND w.service_id = r.service_id
) AS is_added
FROM running r
