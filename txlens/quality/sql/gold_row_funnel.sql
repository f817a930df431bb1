WITH silver AS ($new_load),
sales AS (FROM silver WHERE transaction_type = 'sale'),
scores AS (SELECT dq_flag_risk_score OR dq_flag_region AS flag, risk_score FROM silver),
sizes AS (
    SELECT
        (SELECT count(*) FROM bronze_transactions) - (SELECT count(*) FROM silver) AS duplicates,
        (SELECT count(*) FROM sales WHERE NOT dq_flag_amount) AS valid_sales,
        (SELECT count(*) FROM ($latest_sales)) AS chosen,
        (SELECT count(*) FROM ($largest_latest_sales)) AS ranked
)
SELECT 'regional_risk' AS gold_table, 'duplicate' AS outcome, duplicates AS row_count FROM sizes
UNION ALL SELECT 'regional_risk', 'flagged', count(*) FROM scores WHERE flag
UNION ALL SELECT 'regional_risk', 'null_flag', count(*) FROM scores WHERE flag IS NULL
UNION ALL SELECT 'regional_risk', 'null_score', count(*) - count(risk_score) FROM scores
    WHERE NOT flag
UNION ALL SELECT 'regional_risk', 'used', count(risk_score) FROM scores WHERE NOT flag
UNION ALL SELECT 'top_receivers', 'duplicate', duplicates FROM sizes
UNION ALL SELECT 'top_receivers', 'not_sale', count(*) FROM silver
    WHERE transaction_type IS DISTINCT FROM 'sale'
UNION ALL SELECT 'top_receivers', 'flagged', count(*) FROM sales WHERE dq_flag_amount
UNION ALL SELECT 'top_receivers', 'null_flag', count(*) FROM sales WHERE dq_flag_amount IS NULL
UNION ALL SELECT 'top_receivers', 'superseded', valid_sales - chosen FROM sizes
UNION ALL SELECT 'top_receivers', 'outranked', chosen - ranked FROM sizes
UNION ALL SELECT 'top_receivers', 'used', ranked FROM sizes
