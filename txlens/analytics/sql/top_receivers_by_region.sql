WITH latest AS (
    SELECT DISTINCT ON (location_region, receiving_address) *
    FROM silver_history
    WHERE transaction_type = 'sale' AND NOT (dq_flag_amount OR dq_flag_region)
    ORDER BY timestamp DESC NULLS LAST, amount DESC NULLS LAST
)
SELECT
    location_region,
    row_number() OVER (
        PARTITION BY location_region ORDER BY amount DESC NULLS LAST, receiving_address NULLS LAST
    )::INTEGER AS top_rank,
    receiving_address, amount, timestamp
FROM latest
QUALIFY top_rank <= 3
