-- uses: judged_predictions
SELECT route_id AS route_short_name,
    list_max([h FOR h IN [0, 3, 6, 10, 20, 40] IF h <= greatest(arriving_in_minutes, 0)])
        AS horizon_minutes,
    count(*) AS predictions, avg(error) AS mean_error_seconds,
    avg(abs(error)) AS mean_abs_error_seconds, avg((abs(error) <= 60)::INT) AS within_minute_share
FROM judged_predictions GROUP BY ALL
