WITH silver AS (FROM silver_history)
$latest_sales
