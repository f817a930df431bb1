-- The version of each transaction that survives among the rows of the relation `typed`.
SELECT DISTINCT ON (timestamp_unix, sending_address, receiving_address) *
FROM typed
ORDER BY $is_fraud DESC, $lowest_row_first
