-- uses: observed_stop_delays
SELECT CASE grouping(route_short_name, service_date)
        WHEN 0 THEN 'route_day' WHEN 1 THEN 'route' ELSE 'network' END AS level,
    route_short_name, service_date, count(*) AS arrivals,
    count(*) FILTER (delay_seconds <= -330) AS early,
    count(*) FILTER (delay_seconds > -330 AND delay_seconds < 270) AS on_time,
    count(*) FILTER (delay_seconds >= 270) AS delayed,
    on_time / arrivals AS on_time_share, avg(delay_seconds) AS mean_delay_seconds
FROM observed_stop_delays
GROUP BY ROLLUP (route_short_name, service_date)
HAVING arrivals > 0
