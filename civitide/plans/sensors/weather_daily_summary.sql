-- uses: stream_weather_observations
WITH dated AS (
    SELECT *, make_timestamp(epoch_us(dateTime) + timezone * 1000000)::DATE AS local_date,
        epoch(dateTime) - epoch(lag(dateTime) OVER (
            PARTITION BY latitude, longitude, local_date ORDER BY dateTime)) AS gap
    FROM stream_weather_observations
)
SELECT latitude, longitude, local_date, count(*) AS observations,
    min(temperature) AS min_temperature, max(temperature) AS max_temperature,
    if(abs(avg(temperature)) <= 1e-9, 0, avg(temperature)) AS mean_temperature,
    greatest(max(windSpeed), max(windGust)) AS max_wind,
    count(*) FILTER (rainLast1Hour > 0 OR rainLast3Hours > 0) AS rain_observations,
    count(*) FILTER (snowLast1Hour > 0 OR snowLast3Hours > 0) AS snow_observations,
    max(gap)::BIGINT AS longest_gap_seconds
FROM dated GROUP BY ALL
