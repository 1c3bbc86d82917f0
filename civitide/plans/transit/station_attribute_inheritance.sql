-- uses: newest_stops, newest_calendar_lines
SELECT a.stop_id, coalesce(a.location_type, 0) AS location_type, top.stop_id AS top_stop_id,
    coalesce(nullif(top.stop_timezone, ''), (
        SELECT agency_timezone FROM newest_calendar_lines
        WHERE file_name = 'agency.txt' ORDER BY line_no LIMIT 1
    )) AS stop_timezone,
    coalesce(nullif(a.wheelchair_boarding, 0), nullif(b.wheelchair_boarding, 0),
        nullif(c.wheelchair_boarding, 0), 0) AS wheelchair_boarding
FROM newest_stops a
LEFT JOIN newest_stops b ON b.stop_id = nullif(a.parent_station, '')
LEFT JOIN newest_stops c ON c.stop_id = nullif(b.parent_station, '')
JOIN newest_stops top ON top.stop_id = coalesce(c.stop_id, b.stop_id, a.stop_id)
