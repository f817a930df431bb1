-- The quality report without its time. Percentages are rounded half up in whole numbers.
SELECT
    (SELECT count(*) FROM bronze_transactions) AS total_registros_raw,
    n AS total_registros_apos_limpeza,
    (SELECT count(*) FROM bronze_transactions) - n AS duplicatas_removidas,
    amount_errors AS erros_amount,
    risk_score_errors AS erros_risk_score,
    region_errors AS erros_location_region,
    problem_rows AS total_registros_problematicos,
    ((n - amount_errors) * 20000 + n) // (2 * n) / 100 AS pct_conformidade_amount,
    ((n - risk_score_errors) * 20000 + n) // (2 * n) / 100 AS pct_conformidade_risk_score,
    ((n - region_errors) * 20000 + n) // (2 * n) / 100 AS pct_conformidade_location_region,
    ((n - problem_rows) * 20000 + n) // (2 * n) / 100 AS pct_conformidade_geral
FROM (SELECT count(*) AS n, $error_counts FROM ($new_load))
