WITH legs AS (
    SELECT sending_address AS payer, receiving_address AS payee, sum(amount) AS total
    FROM silver_history
    WHERE transaction_type = 'transfer' AND isfinite(amount) AND amount > 0
        AND sending_address <> receiving_address
    GROUP BY ALL
)
SELECT
    ab.payer AS address_a, bc.payer AS address_b, ca.payer AS address_c,
    least(ab.total, bc.total, ca.total) AS loop_amount
FROM legs AS ab
JOIN legs AS bc ON bc.payer = ab.payee
JOIN legs AS ca ON ca.payer = bc.payee AND ca.payee = ab.payer
WHERE ab.payer < bc.payer AND ab.payer < ca.payer
