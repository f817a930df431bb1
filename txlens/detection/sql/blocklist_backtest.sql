WITH receipts AS (
    SELECT
        $is_fraud AS fraud,
        $cents AS cents,
        epoch_us(timestamp)
            - min(epoch_us(timestamp)) FILTER ($is_fraud) OVER (PARTITION BY receiving_address)
            AS micros_since_fraud
    FROM silver_history
    WHERE receiving_address IS NOT NULL AND timestamp IS NOT NULL
        AND isfinite(amount) AND amount >= 0.01 AND amount < 1e12
)
SELECT
    reaction_seconds,
    count(*) FILTER (fraud) AS blocked_fraud_rows,
    coalesce(sum(cents) FILTER (fraud), 0) AS blocked_fraud_amount,
    count(*) FILTER (NOT fraud) AS blocked_honest_rows,
    coalesce(sum(cents) FILTER (NOT fraud), 0) AS blocked_honest_amount,
    count(*) FILTER (fraud) / (SELECT nullif(count(*), 0) FROM receipts WHERE fraud)
        AS fraud_share_blocked
FROM (VALUES (0), (600), (3600), (86400), (604800)) AS reactions (reaction_seconds)
LEFT JOIN receipts ON micros_since_fraud > reaction_seconds * 1000000::BIGINT
GROUP BY reaction_seconds
