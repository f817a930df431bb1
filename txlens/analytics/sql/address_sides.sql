-- Each row of history once for its sender and once for its receiver.
SELECT sending_address AS address, receiving_address AS other, true AS sent, * FROM silver_history
UNION ALL
SELECT receiving_address, sending_address, false, * FROM silver_history
