-- uses: heart_rate_responses
WITH samples AS (
    SELECT seq_no, userID, requestTimestamp, activitiesHeart[1].dateTime AS first_date,
        activitiesHeartIntraday.datasetInterval, activitiesHeartIntraday.datasetType,
        generate_subscripts(activitiesHeartIntraday.dataset, 1) AS n,
        unnest(activitiesHeartIntraday.dataset) AS s
    FROM heart_rate_responses
), filled AS (
    SELECT seq_no, (n - 1)::INT AS sample_pos, s.time, s.value,
        coalesce(s.date, first_date) AS date, coalesce(s.interval, datasetInterval) AS "interval",
        coalesce(s.granularity, datasetType) AS granularity, coalesce(s.userID, userID) AS userID,
        coalesce(make_timestamptz(s.eventTimestamp * 1000), CASE
            WHEN regexp_full_match(date || ' ' || s.time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN
                timezone('America/Toronto',
                    try_strptime(date || ' ' || s.time, '%Y-%m-%d %H:%M:%S'))
        END) AS eventTimestamp,
        make_timestamptz(coalesce(s.requestTimestamp, requestTimestamp) * 1000) AS requestTimestamp
    FROM samples
)
SELECT * FROM filled
WHERE time IS NOT NULL AND value IS NOT NULL
    AND eventTimestamp IS NOT NULL AND requestTimestamp IS NOT NULL
