WITH sales AS (
    SELECT
        least(sending_address, receiving_address) AS address_a,
        greatest(sending_address, receiving_address) AS address_b,
        sending_address < receiving_address AS from_a,
        epoch_us(timestamp) AS clock,
        $positive_amount AS paid
    FROM silver_history
    WHERE transaction_type = 'sale' AND NOT dq_flag_amount
        AND sending_address <> receiving_address AND timestamp IS NOT NULL
),
gaps AS (
    SELECT address_a, address_b, min(abs(there.clock - back.clock)) // 1000000 AS min_gap_seconds
    FROM (FROM sales WHERE from_a) AS there
    JOIN (FROM sales WHERE NOT from_a) AS back USING (address_a, address_b)
    GROUP BY ALL
)
SELECT
    address_a, address_b, min_gap_seconds,
    count(*) FILTER (from_a) AS sales_a_to_b,
    count(*) FILTER (NOT from_a) AS sales_b_to_a,
    sum(paid) AS total_amount
FROM gaps JOIN sales USING (address_a, address_b)
WHERE min_gap_seconds <= 86400
GROUP BY ALL
