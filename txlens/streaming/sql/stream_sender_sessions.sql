WITH gaps AS (
    SELECT *, timestamp_unix - lag(timestamp_unix) OVER sender AS gap
    FROM ($typed_feed)
    WHERE sending_address IS NOT NULL AND timestamp IS NOT NULL
    WINDOW sender AS (PARTITION BY sending_address ORDER BY timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER sender AS session
    FROM gaps
    WINDOW sender AS (PARTITION BY sending_address ORDER BY timestamp)
)
SELECT
    sending_address,
    min(timestamp) AS first_time,
    max(timestamp) AS last_time,
    count(*) AS messages,
    count(*) FILTER ($is_fraud) AS fraud_messages,
    sum($positive_amount) AS total_amount,
    max(risk_score) FILTER (isfinite(risk_score)) AS max_risk_score
FROM numbered
GROUP BY sending_address, session
