-- uses: calendar_files_load
SELECT table_name, extract_time, count(*) AS row_count
FROM (
    SELECT 'stop_times' AS table_name, extract_time FROM stop_times
    UNION ALL SELECT 'trips', extract_time FROM trips
    UNION ALL SELECT 'stops', extract_time FROM stops
    UNION ALL SELECT 'routes', extract_time FROM routes
    UNION ALL SELECT 'shapes', extract_time FROM shapes
    UNION ALL SELECT replace(file_name, '.txt', ''), extract_time
    FROM calendar_files_load WHERE is_valid
)
GROUP BY ALL
