-- uses: weather_flatten
SELECT * FROM weather_flatten
QUALIFY row_number() OVER (PARTITION BY latitude, longitude, dateTime ORDER BY seq_no DESC) = 1
