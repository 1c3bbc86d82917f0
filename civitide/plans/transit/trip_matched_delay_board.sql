-- uses: matched_predictions
WITH freshest AS (
    SELECT * FROM matched_predictions
    WHERE published_epoch_time <= TIMESTAMPTZ '2024-01-16 17:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY service_date, trip_id, stop_tag
        ORDER BY published_epoch_time DESC, message_id DESC) = 1
)
SELECT route_id AS route_short_name, stop_tag, trip_id, vehicle, scheduled_at,
    arriving_on_epoch_time AS predicted_at, round(delay_seconds / 60)::BIGINT AS delay_minutes,
    CASE WHEN delay_minutes < -5 THEN 'early' WHEN delay_minutes < 5 THEN 'on-time'
        ELSE 'delayed' END AS delay_category
FROM freshest
WHERE predicted_at >= TIMESTAMPTZ '2024-01-16 17:00:00+00'
QUALIFY row_number() OVER (PARTITION BY route_id, stop_tag ORDER BY predicted_at, trip_id) = 1
