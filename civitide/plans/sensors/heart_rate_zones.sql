-- uses: heart_rate_responses
WITH days AS (
    SELECT seq_no, userID AS user_id, requestTimestamp,
        generate_subscripts(activitiesHeart, 1) AS n, unnest(activitiesHeart) AS d
    FROM heart_rate_responses WHERE userID IS NOT NULL
), summaries AS (
    SELECT user_id, try_cast(d.dateTime AS DATE) AS activity_date, d.value AS summary
    FROM days
    WHERE regexp_full_match(d.dateTime, '\d{4}-\d\d-\d\d') AND activity_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, activity_date
        ORDER BY requestTimestamp DESC NULLS LAST, seq_no DESC, n) = 1
), zones AS (
    SELECT *, generate_subscripts(summary.heartRateZones, 1) AS n,
        unnest(summary.heartRateZones) AS z
    FROM summaries
)
SELECT user_id, activity_date, (n - 1)::INT AS zone_pos, z.name AS zone_name, z.min AS min_rate,
    z.max AS max_rate, z.minutes, z.caloriesOut AS calories_out,
    summary.restingHeartRate AS resting_heart_rate
FROM zones
