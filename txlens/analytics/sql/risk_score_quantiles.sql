SELECT
    location_region,
    count(*) AS scored_rows,
    min(risk_score) AS min_score,
    quantile_cont(risk_score, 0.5) AS p50,
    quantile_cont(risk_score, 0.9) AS p90,
    quantile_cont(risk_score, 0.99) AS p99,
    max(risk_score) AS max_score
FROM silver_history
WHERE NOT (dq_flag_risk_score OR dq_flag_region) AND isfinite(risk_score)
GROUP BY ALL
