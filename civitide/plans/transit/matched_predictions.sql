-- uses: arrival_table_upsert, stop_map_upsert, newest_stops, timed_calls
WITH offsets AS (
    SELECT trip_id, stop_code, min(arrives) AS seconds
    FROM timed_calls JOIN newest_stops USING (stop_id)
    WHERE arrives IS NOT NULL
    GROUP BY ALL
)
SELECT p.*, trip_id,
    timezone('America/Toronto',
        make_timestamptz(epoch_us(arriving_on_epoch_time) + (43200 - seconds) * 1000000::BIGINT)
    )::DATE AS service_date,
    to_timestamp(epoch(timezone('America/Toronto', service_date::TIMESTAMP)) + seconds)
        AS scheduled_at,
    (floor(epoch(arriving_on_epoch_time)) - epoch(scheduled_at))::BIGINT AS delay_seconds
FROM arrival_table_upsert p
JOIN stop_map_upsert ON tag = stop_tag
JOIN offsets ON trip_id = trip_tag AND stop_code = id
