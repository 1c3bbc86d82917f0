-- uses: matched_predictions, observed_stop_delays
SELECT p.*, (epoch_ms(p.arriving_on_epoch_time) - epoch_ms(w.arriving_on_epoch_time)) / 1000
    AS error
FROM matched_predictions p
JOIN (FROM matched_predictions SEMI JOIN observed_stop_delays USING (message_id)) w
    USING (service_date, trip_id, stop_tag)
WHERE w.arriving_in_minutes <= 3 AND p.published_epoch_time < w.published_epoch_time
