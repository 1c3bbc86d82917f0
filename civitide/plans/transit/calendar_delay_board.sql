-- uses: valid_predictions, stop_map_upsert, timed_calls, active_services
-- uses: newest_trips, newest_stops
WITH known AS (
    SELECT * FROM valid_predictions
    WHERE published_epoch_time <= TIMESTAMPTZ '2024-01-16 17:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY message_id ORDER BY published_epoch_time DESC, seq_no DESC) = 1
), offsets AS (
    SELECT trip_id, stop_code, min(arrives) AS seconds
    FROM timed_calls JOIN newest_stops USING (stop_id) WHERE arrives IS NOT NULL GROUP BY ALL
), freshest AS (
    SELECT known.*, trip_id, stop_code,
        timezone('America/Toronto', arriving_on_epoch_time + to_seconds(43200 - seconds))::DATE
            AS service_date,
        timezone('America/Toronto', service_date::TIMESTAMP) + to_seconds(seconds) AS scheduled_at
    FROM known
    JOIN stop_map_upsert ON tag = stop_tag
    JOIN offsets ON trip_id = trip_tag AND stop_code = id
    QUALIFY row_number() OVER (
        PARTITION BY service_date, trip_id, stop_tag
        ORDER BY published_epoch_time DESC, message_id DESC) = 1
), spots AS (
    SELECT * FROM newest_stops
    QUALIFY row_number() OVER (PARTITION BY stop_code ORDER BY stop_id) = 1
)
SELECT freshest.route_id AS route_short_name, stop_tag, direction_id, stop_code,
    stop_title AS stop_name, trip_id, trip_headsign,
    timezone('America/Toronto', scheduled_at) AS scheduled_at_local_time,
    timezone('America/Toronto', arriving_on_epoch_time) AS predicted_at_local_time,
    round((floor(epoch(arriving_on_epoch_time)) - epoch(scheduled_at)) / 60)::BIGINT
        AS delay_minutes,
    round((floor(epoch(arriving_on_epoch_time)) - epoch(TIMESTAMPTZ '2024-01-16 17:00:00+00')) / 60)
        ::BIGINT AS arriving_in_minutes,
    stop_lat AS latitude, stop_lon AS longitude,
    timezone('America/Toronto', published_epoch_time) AS published_local_time,
    CASE WHEN delay_minutes < -5 THEN 'early' WHEN delay_minutes < 5 THEN 'on-time'
        ELSE 'delayed' END AS delay_category
FROM freshest
JOIN newest_trips USING (trip_id)
JOIN active_services USING (service_date, service_id)
JOIN spots USING (stop_code)
WHERE arriving_on_epoch_time >= TIMESTAMPTZ '2024-01-16 17:00:00+00'
    AND branch = freshest.route_id
QUALIFY row_number() OVER (
    PARTITION BY freshest.route_id, stop_tag, direction_id
    ORDER BY arriving_on_epoch_time, trip_id) = 1
