-- uses: trip_spans
SELECT trip_id, block_id, service_id, start_seconds, end_seconds,
    lag(trip_id) OVER earlier AS previous_trip_id,
    start_seconds - max(end_seconds) OVER earlier AS layover_seconds,
    coalesce(layover_seconds < 0, false) AS is_conflict
FROM trip_spans
WHERE block_id <> '' AND service_id <> ''
WINDOW earlier AS (
    PARTITION BY block_id, service_id ORDER BY start_seconds, trip_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
