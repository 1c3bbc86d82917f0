-- A JSON value cast to text keeps its quotes, so only real numbers pass these casts.
WITH documents AS (
    SELECT seq_no, if(json_valid(payload), payload, NULL)::JSON AS j
    FROM sensor_messages WHERE topic = 'weather'
), kinds AS (
    SELECT seq_no,
        [try_cast(v::VARCHAR AS DOUBLE) FOR v IN json_extract(j, [
            '$.coord.lon', '$.coord.lat', '$.main.temp', '$.main.temp_min', '$.main.temp_max',
            '$.main.feels_like', '$.wind.speed'])] AS number,
        [if(regexp_full_match(v::VARCHAR, '-?\d+'), try_cast(v::VARCHAR AS BIGINT), NULL)
            FOR v IN json_extract(j, [
                '$.main.pressure', '$.main.humidity', '$.visibility', '$.wind.deg', '$.clouds.all',
                '$.dt', '$.sys.sunrise', '$.sys.sunset', '$.timezone'])] AS whole,
        [if(json_type(v) = 'VARCHAR', v ->> '$', NULL)
            FOR v IN json_extract(j, ['$.sys.country', '$.name'])] AS text,
        [try_cast(v::VARCHAR AS DOUBLE) FOR v IN json_extract(j, [
            '$.wind.gust', '$.rain.oneHour', '$.rain.threeHours', '$.snow.oneHour',
            '$.snow.threeHours'])] AS optional
    FROM documents
)
SELECT seq_no, number[1] AS longitude, number[2] AS latitude, number[3] AS temperature,
    number[4] AS temperatureMin, number[5] AS temperatureMax, number[6] AS feelsLike,
    whole[1] AS pressure, whole[2] AS humidity, whole[3] AS visibility, number[7] AS windSpeed,
    whole[4] AS windDirectionDegrees, optional[1] AS windGust, whole[5] AS cloudiness,
    optional[2] AS rainLast1Hour, optional[3] AS rainLast3Hours,
    optional[4] AS snowLast1Hour, optional[5] AS snowLast3Hours,
    to_timestamp(whole[6]) AS dateTime, to_timestamp(whole[7]) AS sunriseTime,
    to_timestamp(whole[8]) AS sunsetTime, whole[9] AS timezone,
    text[1] AS countryCode, text[2] AS city
FROM kinds
WHERE list_count(number) = 7 AND list_count(whole) = 9 AND list_count(text) = 2
