-- Each receiver's latest valid sale in the relation `silver`.
SELECT DISTINCT ON (receiving_address) receiving_address, amount, timestamp
FROM silver
WHERE transaction_type = 'sale' AND NOT dq_flag_amount
ORDER BY timestamp DESC NULLS LAST, amount DESC NULLS LAST
