SELECT * EXCLUDE (mean), $rounded_mean AS avg_risk_score
FROM (
    SELECT
        (3 - bit_count(grouping(location_region, age_group, anomaly)))::INTEGER AS depth,
        location_region, age_group, anomaly,
        count(*) AS row_count,
        count(DISTINCT sending_address) AS senders,
        count(*) FILTER ($is_fraud) AS fraud_rows,
        avg(risk_score) FILTER (isfinite(risk_score)) AS mean
    FROM silver_history
    WHERE NOT (dq_flag_risk_score OR dq_flag_region)
    GROUP BY ROLLUP (location_region, age_group, anomaly)
)
WHERE row_count > 0
