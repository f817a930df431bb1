SELECT
    receiving_address,
    count(*) AS estimated_rows,
    (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM bronze_transactions
WHERE receiving_address IS NOT NULL
GROUP BY receiving_address
QUALIFY estimated_rows * 500 >= total_rows
