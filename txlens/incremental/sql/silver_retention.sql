WITH listed AS (SELECT $normal_address AS normal FROM address_watchlist),
held AS (
    SELECT address
    FROM (SELECT unnest([sending_address, receiving_address]) AS address FROM silver_history)
    WHERE $normal_address IN (FROM listed)
),
sales AS (SELECT *, transaction_type = 'sale' AND NOT dq_flag_amount AS sold FROM silver_history),
judged AS (
    SELECT
        $event_day AS event_day,
        CASE
            WHEN timestamp IS NULL THEN 'undated'
            WHEN timestamp >= TIMESTAMPTZ '2025-03-01 00:00:00+00' THEN 'recent'
            WHEN sending_address IN (FROM held) OR receiving_address IN (FROM held) THEN 'held'
            WHEN sold AND timestamp = max(timestamp) FILTER (sold) OVER receiver THEN 'latest_sale'
            ELSE 'expired'
        END AS outcome
    FROM sales
    WINDOW receiver AS (PARTITION BY receiving_address)
)
SELECT event_day, outcome, count(*) AS row_count FROM judged GROUP BY ALL
