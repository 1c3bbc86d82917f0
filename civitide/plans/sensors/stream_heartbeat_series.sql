-- uses: heartbeat_samples
SELECT * FROM heartbeat_samples
WHERE userID IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY userID, eventTimestamp
    ORDER BY requestTimestamp DESC, seq_no DESC, sample_pos DESC) = 1
