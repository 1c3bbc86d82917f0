-- uses: valid_predictions
SELECT * EXCLUDE (seq_no, received_at)
FROM valid_predictions
QUALIFY row_number() OVER (
    PARTITION BY message_id ORDER BY published_epoch_time DESC, seq_no DESC) = 1
