WITH totals AS (
    SELECT receiving_address, count(*) AS sale_count, sum($cents) AS total_amount
    FROM silver_history
    WHERE transaction_type = 'sale' AND NOT dq_flag_amount AND receiving_address IS NOT NULL
        AND isfinite(amount) AND amount >= 0.01 AND amount < 1e12
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER ranking AS sales_rank,
    (sum(total_amount) OVER ranking)::DOUBLE / (sum(total_amount) OVER ())::DOUBLE
        AS cumulative_share
FROM totals
WINDOW ranking AS (ORDER BY total_amount DESC, receiving_address)
