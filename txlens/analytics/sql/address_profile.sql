SELECT
    address,
    count(*) FILTER (sent) AS sent_rows,
    count(*) FILTER (NOT sent) AS received_rows,
    sum(if(sent, $positive_amount, 0)) AS sent_amount,
    sum(if(sent, 0, $positive_amount)) AS received_amount,
    count(DISTINCT other) FILTER (other <> address) AS counterparties,
    count(*) FILTER (sent AND $is_fraud) AS fraud_sent,
    count(*) FILTER (NOT sent AND $is_fraud) AS fraud_received,
    avg(risk_score) FILTER (sent AND isfinite(risk_score)) AS avg_sent_risk,
    min(timestamp) AS first_seen,
    max(timestamp) AS last_seen
FROM ($address_sides)
WHERE address IS NOT NULL
GROUP BY address
