WITH RECURSIVE forwarded AS MATERIALIZED ($pass_through_payments),
ancestors AS (
    SELECT
        sending_address, receiving_address, timestamp, amount, 1 AS hops,
        source_address AS origin_address, source_time AS origin_time,
        source_amount AS origin_amount, sending_address AS origin_receiver
    FROM forwarded
    UNION ALL
    SELECT
        a.sending_address, a.receiving_address, a.timestamp, a.amount, a.hops + 1,
        f.source_address, f.source_time, f.source_amount, f.sending_address
    FROM ancestors AS a
    JOIN forwarded AS f
        ON f.sending_address = a.origin_address AND f.receiving_address = a.origin_receiver
        AND f.timestamp = a.origin_time AND f.amount = a.origin_amount
)
SELECT DISTINCT ON (sending_address, receiving_address, timestamp, amount)
    * EXCLUDE (origin_receiver)
FROM ancestors
ORDER BY hops DESC
