-- uses: trip_spans, active_services
WITH runs AS (
    SELECT * FROM trip_spans JOIN active_services USING (service_id)
    WHERE route_id IS NOT NULL AND end_seconds > start_seconds
), counted AS (
    SELECT *, (
        SELECT count(*) FROM runs o
        WHERE o.service_date = r.service_date AND o.route_id = r.route_id
            AND o.start_seconds <= r.start_seconds AND r.start_seconds < o.end_seconds
    ) AS running
    FROM runs r
)
SELECT service_date, route_id, count(*) AS trips,
    sum(end_seconds - start_seconds)::BIGINT AS service_seconds, max(running) AS peak_vehicles,
    first(start_seconds ORDER BY running DESC, start_seconds) AS peak_seconds
FROM counted GROUP BY ALL
