SELECT clock,
    try_cast(split_part(clock, ':', 1) AS INT) * 3600
        + try_cast(split_part(clock, ':', 2) AS INT) * 60
        + try_cast(split_part(clock, ':', 3) AS INT) AS seconds
FROM (SELECT arrival_time AS clock FROM stop_times UNION SELECT departure_time FROM stop_times)
WHERE regexp_full_match(clock, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
