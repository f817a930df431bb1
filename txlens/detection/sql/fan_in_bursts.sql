WITH windows AS (
    SELECT
        receiving_address,
        timestamp AS peak_at,
        count(DISTINCT sending_address) OVER last_hour AS peak_senders,
        count(DISTINCT if($is_fraud, sending_address, NULL)) OVER last_hour AS fraud_senders
    FROM silver_history
    WHERE sending_address <> receiving_address AND timestamp IS NOT NULL
    WINDOW last_hour AS (
        PARTITION BY receiving_address ORDER BY epoch_us(timestamp) RANGE 3599999999 PRECEDING
    )
)
SELECT DISTINCT ON (receiving_address) *
FROM windows
WHERE peak_senders >= 5
ORDER BY peak_senders DESC, peak_at
