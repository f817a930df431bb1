WITH sales AS (
    SELECT receiving_address, amount, timestamp, $event_day AS day
    FROM silver_history
    WHERE transaction_type = 'sale' AND NOT dq_flag_amount AND timestamp IS NOT NULL
),
standing AS (
    SELECT DISTINCT ON (as_of_day, receiving_address) *
    FROM (SELECT DISTINCT day AS as_of_day FROM sales) JOIN sales ON day <= as_of_day
    ORDER BY timestamp DESC, amount DESC NULLS LAST
)
SELECT
    as_of_day,
    row_number() OVER (
        PARTITION BY as_of_day ORDER BY amount DESC NULLS LAST, receiving_address NULLS LAST
    )::INTEGER AS top_rank,
    receiving_address, amount, timestamp
FROM standing
QUALIFY top_rank <= 3
