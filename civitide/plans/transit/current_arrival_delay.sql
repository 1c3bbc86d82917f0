-- uses: next_predicted_arrivals, next_scheduled_arrivals
SELECT p.route_short_name, stop_tag, stop_code, direction_id, p.stop_name, trip_headsign,
    timezone('America/Toronto', scheduled_at_utc_time) AS scheduled_at_local_time,
    timezone('America/Toronto', arriving_on_epoch_time) AS predicted_at_local_time,
    stop_sequence,
    round((epoch(scheduled_at_utc_time) - floor(epoch(arriving_on_epoch_time))) / 60)::BIGINT
        AS delay_minutes,
    round(
        (floor(epoch(arriving_on_epoch_time)) - epoch(TIMESTAMPTZ '2024-01-16 17:00:00+00')) / 60
    )::BIGINT AS arriving_in_minutes,
    s.latitude, s.longitude,
    timezone('America/Toronto', published_epoch_time) AS published_local_time,
    CASE WHEN delay_minutes < -5 THEN 'early' WHEN delay_minutes < 5 THEN 'on-time'
        ELSE 'delayed' END AS delay_category
FROM next_predicted_arrivals p
JOIN next_scheduled_arrivals s ON s.route_short_name = p.route_short_name AND stop_code = stop_id
