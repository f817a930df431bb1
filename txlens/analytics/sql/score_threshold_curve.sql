WITH scored AS (
    SELECT risk_score, $is_fraud AS fraud
    FROM silver_history
    WHERE NOT dq_flag_risk_score AND isfinite(risk_score)
)
SELECT DISTINCT
    risk_score AS threshold,
    count(*) OVER at_least AS alerts,
    count(*) FILTER (fraud) OVER at_least AS true_alerts,
    true_alerts / alerts AS alert_precision,
    true_alerts / nullif(count(*) FILTER (fraud) OVER (), 0) AS recall,
    (alerts - true_alerts) / nullif(count(*) FILTER (NOT fraud) OVER (), 0) AS false_alarm_rate
FROM scored
WINDOW at_least AS (ORDER BY risk_score DESC)
