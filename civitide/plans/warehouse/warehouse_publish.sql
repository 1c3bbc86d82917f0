-- uses: calendar_files_load, post_report, author_profiles, current_arrival_delay
-- uses: route_stop_profile, route_trip_profile
SELECT object_name, if(starts_with(object_name, 'raw_'), 'table', 'view') AS kind, row_count
FROM (
    SELECT 'raw_stop_times' AS object_name, count(*) AS row_count FROM stop_times
    UNION ALL SELECT 'raw_trips', count(*) FROM trips
    UNION ALL SELECT 'raw_stops', count(*) FROM stops
    UNION ALL SELECT 'raw_routes', count(*) FROM routes
    UNION ALL SELECT 'raw_shapes', count(*) FROM shapes
    UNION ALL SELECT 'raw_' || name, count(line_no)
    FROM (VALUES ('agency'), ('calendar'), ('calendar_dates')) AS names (name)
    LEFT JOIN calendar_files_load ON file_name = name || '.txt' AND is_valid
    GROUP BY name
    UNION ALL SELECT 'raw_next_vehicle_arrival', count(*) FROM arrival_table_upsert
    UNION ALL SELECT 'raw_tweets', count(*) FROM post_table_upsert
    UNION ALL SELECT 'raw_next_vehicle_arrival_stops', count(*) FROM stop_map_upsert
    UNION ALL SELECT 'reporting_tweets', count(*) FROM post_report
    UNION ALL SELECT 'reporting_twitter_handles', count(*) FROM author_profiles
    UNION ALL SELECT 'reporting_next_scheduled_arrivals', count(*) FROM next_scheduled_arrivals
    UNION ALL SELECT 'reporting_next_predicted_arrivals', count(*) FROM next_predicted_arrivals
    UNION ALL SELECT 'reporting_current_arrival_delay', count(*) FROM current_arrival_delay
    UNION ALL SELECT 'reporting_route_stop_profile', count(*) FROM route_stop_profile
    UNION ALL SELECT 'reporting_route_trip_profile', count(*) FROM route_trip_profile
)
