-- The regional table for the relation `silver`.
SELECT location_region, $rounded_mean AS avg_risk_score
FROM (
    SELECT location_region, avg(risk_score) AS mean
    FROM silver
    WHERE NOT (dq_flag_risk_score OR dq_flag_region)
    GROUP BY ALL
)
ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST
