WITH settings AS (
    SELECT
        location_region, ip_prefix, login_frequency, purchase_pattern, age_group,
        count(*) AS row_count,
        count(*) FILTER ($is_fraud) AS fraud_rows,
        (SELECT count(*) FROM silver_history) AS all_rows,
        (SELECT count(*) FROM silver_history WHERE $is_fraud) AS all_fraud
    FROM silver_history
    GROUP BY CUBE (location_region, ip_prefix, login_frequency, purchase_pattern, age_group)
    HAVING grouping(location_region, ip_prefix, login_frequency, purchase_pattern, age_group) < 31
        AND (grouping(location_region) = 1 OR location_region IS NOT NULL)
        AND (grouping(ip_prefix) = 1 OR ip_prefix IS NOT NULL)
        AND (grouping(login_frequency) = 1 OR login_frequency IS NOT NULL)
        AND (grouping(purchase_pattern) = 1 OR purchase_pattern IS NOT NULL)
        AND (grouping(age_group) = 1 OR age_group IS NOT NULL)
)
SELECT * EXCLUDE (all_rows, all_fraud), (fraud_rows / row_count) / (all_fraud / all_rows) AS lift
FROM settings
WHERE all_fraud > 0 AND row_count * 200 >= all_rows
    AND fraud_rows * all_rows >= 2 * row_count * all_fraud
