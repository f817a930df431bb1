-- The row that survives for each key of the relation `sides`, and whether the key was stored.
SELECT DISTINCT ON (timestamp, sending_address, receiving_address)
    *,
    bool_or(NOT incoming) OVER (PARTITION BY timestamp, sending_address, receiving_address)
        AS was_stored
FROM sides
ORDER BY $is_fraud DESC, incoming, $lowest_row_first
