WITH moments AS (
    SELECT DISTINCT sending_address, receiving_address, amount, timestamp
    FROM silver_history
    WHERE isfinite(amount) AND timestamp IS NOT NULL
        AND sending_address IS NOT NULL AND receiving_address IS NOT NULL
),
gaps AS (
    SELECT *, epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER (
        PARTITION BY sending_address, receiving_address, amount ORDER BY timestamp
    ) AS gap
    FROM moments
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 10000000) OVER (
        PARTITION BY sending_address, receiving_address, amount ORDER BY timestamp
    ) AS run
    FROM gaps
)
SELECT
    sending_address, receiving_address, amount,
    min(timestamp) AS first_time, max(timestamp) AS last_time, count(*) AS attempts
FROM numbered
GROUP BY sending_address, receiving_address, amount, run
HAVING attempts > 1
