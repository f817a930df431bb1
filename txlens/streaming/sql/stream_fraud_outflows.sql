WITH messages AS ($typed_feed)
SELECT
    fraud.message_id, fraud.receiving_address, fraud.timestamp,
    count(*) AS outflows,
    sum(paid) AS outflow_amount,
    min(moved.timestamp) AS first_outflow_at
FROM (FROM messages WHERE $is_fraud) AS fraud
JOIN (SELECT *, $positive_amount AS paid FROM messages WHERE transaction_type = 'transfer') AS moved
    ON moved.sending_address = fraud.receiving_address
    AND epoch(moved.timestamp) - epoch(fraud.timestamp) BETWEEN 1 AND 3600
GROUP BY ALL
