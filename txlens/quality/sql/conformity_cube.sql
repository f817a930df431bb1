SELECT * RENAME (n AS row_count), $conformity_pct AS conformity_pct
FROM (
    SELECT
        grouping(location_region, transaction_type, age_group)::INTEGER AS summed_over,
        location_region, transaction_type, age_group, count(*) AS n, $error_counts
    FROM silver_history
    GROUP BY CUBE (location_region, transaction_type, age_group)
)
WHERE n > 0
