-- uses: heart_rate_zones, stream_heartbeat_series
SELECT user_id, activity_date, zone_pos, zone_name, minutes AS reported_minutes,
    count(value) AS samples,
    coalesce(sum(CASE granularity WHEN 'minute' THEN s.interval * 60
        WHEN 'second' THEN s.interval END), 0)::BIGINT AS sampled_seconds,
    avg(value) AS mean_rate
FROM heart_rate_zones
LEFT JOIN stream_heartbeat_series s ON userID = user_id AND date = activity_date::VARCHAR
    AND min_rate <= value AND value < max_rate
GROUP BY ALL
