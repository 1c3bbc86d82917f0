SELECT * REPLACE (
    make_timestamptz(arriving_on_epoch_time * 1000) AS arriving_on_epoch_time,
    make_timestamptz(published_epoch_time * 1000) AS published_epoch_time)
FROM arrival_messages
WHERE COLUMNS(*) IS NOT NULL
    AND arriving_on_epoch_time BETWEEN 0 AND 9999999999999
    AND published_epoch_time BETWEEN 0 AND 9999999999999
