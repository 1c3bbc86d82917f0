-- uses: matched_predictions
SELECT service_date, trip_id, stop_tag, message_id, route_id AS route_short_name, dir_tag, vehicle,
    scheduled_at, arriving_on_epoch_time AS observed_at, delay_seconds
FROM matched_predictions
QUALIFY row_number() OVER (
    PARTITION BY service_date, trip_id, stop_tag
    ORDER BY published_epoch_time DESC, message_id DESC) = 1
