-- uses: timed_calls, newest_trips
SELECT trip_id, route_id, service_id, block_id,
    min(departs) AS start_seconds, max(arrives) AS end_seconds
FROM newest_trips JOIN timed_calls USING (trip_id)
GROUP BY ALL
HAVING start_seconds IS NOT NULL AND end_seconds IS NOT NULL
