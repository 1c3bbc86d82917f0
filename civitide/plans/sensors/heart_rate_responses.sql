WITH documents AS (
    SELECT seq_no, if(json_valid(payload), payload, NULL)::JSON AS j
    FROM sensor_messages WHERE topic = 'heart_rate'
), mistyped AS (
    SELECT seq_no FROM documents, json_tree(j) node
    WHERE node.type <> 'NULL' AND NOT CASE
        WHEN node.key IN ('userID', 'dateTime', 'name', 'time', 'date', 'granularity',
            'datasetType')
            THEN node.type = 'VARCHAR'
        WHEN node.key IN ('requestTimestamp', 'eventTimestamp', 'interval', 'datasetInterval',
                'min', 'max', 'minutes', 'restingHeartRate')
            OR node.fullkey LIKE '%.dataset[%].value' THEN node.type IN ('BIGINT', 'UBIGINT')
        WHEN node.key = 'caloriesOut' THEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        WHEN node.key IN ('activitiesHeart', 'heartRateZones', 'customHeartRateZones', 'dataset')
            THEN node.type = 'ARRAY'
        WHEN node.key IN ('activitiesHeartIntraday', 'value') THEN node.type = 'OBJECT'
    END
)
SELECT seq_no, unnest(from_json(j, '{
    "userID": "VARCHAR", "requestTimestamp": "BIGINT",
    "activitiesHeart": [{"dateTime": "VARCHAR", "value": {
        "restingHeartRate": "BIGINT",
        "heartRateZones": [{"name": "VARCHAR", "min": "BIGINT", "max": "BIGINT",
            "minutes": "BIGINT", "caloriesOut": "DOUBLE"}]}}],
    "activitiesHeartIntraday": {"datasetInterval": "BIGINT", "datasetType": "VARCHAR",
        "dataset": [{"time": "VARCHAR", "value": "BIGINT", "date": "VARCHAR", "interval": "BIGINT",
            "granularity": "VARCHAR", "userID": "VARCHAR", "eventTimestamp": "BIGINT",
            "requestTimestamp": "BIGINT"}]}}'))
FROM documents ANTI JOIN mistyped USING (seq_no)
