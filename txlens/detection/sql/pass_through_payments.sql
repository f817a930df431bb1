WITH payments AS (
    SELECT DISTINCT sending_address, receiving_address, timestamp, $cents AS amount
    FROM silver_history
    WHERE sending_address <> receiving_address AND timestamp IS NOT NULL
        AND isfinite(amount) AND amount >= 0.01 AND amount < 1e12
),
receipts AS (
    SELECT DISTINCT ON (receiving_address, timestamp) *
    FROM payments
    ORDER BY amount DESC, sending_address
)
SELECT
    paid.*,
    got.sending_address AS source_address, got.timestamp AS source_time, got.amount AS source_amount
FROM payments AS paid
ASOF JOIN receipts AS got
    ON paid.sending_address = got.receiving_address AND paid.timestamp > got.timestamp
WHERE epoch_us(paid.timestamp) - epoch_us(got.timestamp) <= 3600000000
    AND paid.amount * 10 BETWEEN got.amount * 9 AND got.amount * 10
