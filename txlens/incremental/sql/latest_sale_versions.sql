SELECT
    receiving_address,
    timestamp AS valid_from,
    lead(timestamp) OVER (PARTITION BY receiving_address ORDER BY timestamp) AS valid_to,
    max(amount) AS amount,
    valid_to IS NULL AS is_current
FROM (FROM silver_history UNION ALL BY NAME FROM ($typed_feed))
WHERE transaction_type = 'sale' AND NOT dq_flag_amount
    AND receiving_address IS NOT NULL AND timestamp IS NOT NULL
GROUP BY receiving_address, timestamp
