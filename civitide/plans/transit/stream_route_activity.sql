-- uses: valid_predictions
SELECT route_id, to_timestamp(epoch_ms(published_epoch_time) // 900000 * 900) AS window_start,
    count(*) AS deliveries, count(DISTINCT message_id) AS messages,
    count(DISTINCT vehicle) AS vehicles,
    count(*) FILTER (epoch_ms(received_at) - epoch_ms(published_epoch_time) > 300000)
        AS late_deliveries,
    max(epoch_ms(received_at) - epoch_ms(published_epoch_time)) AS max_lag_millis
FROM valid_predictions GROUP BY ALL
