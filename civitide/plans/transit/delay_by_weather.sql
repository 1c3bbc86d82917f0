-- uses: observed_stop_delays, located_feed_stops, stream_weather_observations
WITH nearest AS (
    SELECT tag, latitude, longitude, 2 * 6371000 * asin(sqrt(
        pow(sin((radians(latitude) - y) / 2), 2)
        + cos(y) * cos(radians(latitude)) * pow(sin((radians(longitude) - x) / 2), 2)
    )) AS metres
    FROM located_feed_stops, (SELECT DISTINCT latitude, longitude FROM stream_weather_observations)
    WHERE metres <= 25000
    QUALIFY row_number() OVER (PARTITION BY tag ORDER BY metres, latitude, longitude) = 1
)
SELECT route_short_name,
    CASE WHEN dateTime IS NULL OR epoch_ms(observed_at) - epoch_ms(dateTime) > 10800000
            THEN 'unknown'
        WHEN snowLast1Hour > 0 OR snowLast3Hours > 0 THEN 'snow'
        WHEN rainLast1Hour > 0 OR rainLast3Hours > 0 THEN 'rain'
        ELSE 'dry' END AS weather,
    count(*) AS arrivals, avg(delay_seconds) AS mean_delay_seconds,
    avg((delay_seconds >= 270)::INT) AS delayed_share
FROM observed_stop_delays
LEFT JOIN nearest n ON tag = stop_tag
ASOF LEFT JOIN stream_weather_observations w
    ON w.latitude = n.latitude AND w.longitude = n.longitude AND observed_at >= dateTime
GROUP BY ALL
