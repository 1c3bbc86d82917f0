-- uses: post_report, observed_stop_delays
WITH mentions AS (
    SELECT is_notice, from_ttc, timezone('America/Toronto', timestamp_ms)::DATE AS local_date,
        unnest(list_distinct(regexp_extract_all(content, '(?i)\broute (\d+)\b', 1)))
            AS route_short_name
    FROM post_report WHERE NOT is_retweet
)
SELECT route_short_name, local_date, count(from_ttc) AS posts,
    count(*) FILTER (is_notice) AS notices, count(*) FILTER (NOT from_ttc) AS rider_posts,
    count(delay_seconds) AS arrivals, avg(delay_seconds) AS mean_delay_seconds
FROM (
    FROM mentions
    UNION ALL BY NAME
    SELECT route_short_name, service_date AS local_date, delay_seconds FROM observed_stop_delays
)
GROUP BY ALL
