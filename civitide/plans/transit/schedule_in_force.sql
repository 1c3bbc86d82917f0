-- uses: calendar_files_load
WITH lines AS (
    SELECT * FROM calendar_files_load WHERE is_valid
), days AS (
    SELECT extract_time, record_id, weekdays,
        start_date + unnest(range(end_date - start_date + 1))::INT AS service_date
    FROM lines WHERE file_name = 'calendar.txt'
), running AS (
    SELECT extract_time, service_date, record_id AS service_id
    FROM days WHERE weekdays[isodow(service_date)] = '1'
    UNION SELECT extract_time, exception_date, record_id
    FROM lines WHERE file_name = 'calendar_dates.txt' AND exception_type = 1
    EXCEPT SELECT extract_time, exception_date, record_id
    FROM lines WHERE file_name = 'calendar_dates.txt' AND exception_type = 2
), in_force AS (
    SELECT * FROM running r
    WHERE extract_time = (
        SELECT max(f.extract_time) FROM schedule_files f
        WHERE timezone('America/Toronto', f.extract_time)::DATE <= r.service_date)
), trip_calls AS (
    SELECT extract_time, trip_id, count(*) AS calls
    FROM (SELECT DISTINCT * FROM stop_times) GROUP BY ALL
), agencies AS (
    SELECT extract_time, record_id AS agency_id, arg_min(agency_name, line_no) AS agency_name
    FROM lines WHERE file_name = 'agency.txt' GROUP BY ALL
)
SELECT service_date, route_id, extract_time, route_short_name, agency_name, count(*) AS trips,
    coalesce(sum(calls), 0)::BIGINT AS calls
FROM in_force
JOIN (SELECT DISTINCT * FROM trips) USING (extract_time, service_id)
LEFT JOIN trip_calls USING (extract_time, trip_id)
LEFT JOIN (SELECT DISTINCT * FROM routes) USING (extract_time, route_id)
LEFT JOIN agencies USING (extract_time, agency_id)
WHERE route_id IS NOT NULL
GROUP BY ALL
