-- uses: arrival_table_upsert, stop_map_upsert
SELECT id AS stop_id, route_id AS route_short_name, route_title AS route_long_name, stop_tag,
    stop_title AS stop_name, trip_tag, vehicle AS vehicle_number, arriving_on_epoch_time,
    published_epoch_time, arriving_in_minutes, arriving_in_seconds, m.*
FROM arrival_table_upsert
JOIN stop_map_upsert m ON tag = stop_tag AND id IS NOT NULL
WHERE arriving_on_epoch_time >= TIMESTAMPTZ '2024-01-16 17:00:00+00' AND branch = route_id
QUALIFY row_number() OVER (
    PARTITION BY route_id, stop_tag
    ORDER BY arriving_on_epoch_time, published_epoch_time DESC, message_id) = 1
