WITH centred AS (
    SELECT
        sending_address, receiving_address, timestamp, amount,
        median(amount) OVER (PARTITION BY sending_address) AS median_amount
    FROM silver_history
    WHERE sending_address IS NOT NULL AND isfinite(amount) AND amount > 0
    QUALIFY count(*) OVER (PARTITION BY sending_address) >= 10
)
SELECT
    *,
    median(abs(amount - median_amount)) OVER (PARTITION BY sending_address) AS median_deviation,
    0.6745 * (amount - median_amount) / nullif(median_deviation, 0) AS robust_score
FROM centred
QUALIFY robust_score > 3.5
