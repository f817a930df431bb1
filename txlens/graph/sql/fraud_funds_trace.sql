WITH RECURSIVE payments AS (
    FROM silver_history WHERE sending_address <> receiving_address AND timestamp IS NOT NULL
),
exposures AS (
    SELECT receiving_address AS address, timestamp AS moment, true AS direct
    FROM payments
    WHERE $is_fraud
    UNION
    SELECT receiving_address, timestamp, false
    FROM exposures JOIN payments ON sending_address = address AND timestamp > moment
    WHERE transaction_type = 'transfer'
)
SELECT DISTINCT ON (address) address, moment AS exposed_at, direct AS is_direct
FROM exposures
ORDER BY moment, direct DESC
