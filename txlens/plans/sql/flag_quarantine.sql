SELECT
    dq_flag_amount, dq_flag_risk_score, dq_flag_region,
    CASE $any_flag WHEN true THEN 'flagged' WHEN false THEN 'clean' ELSE 'undecided' END
        AS destination,
    count(*) AS row_count
FROM silver_history
GROUP BY ALL
