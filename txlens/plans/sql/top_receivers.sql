WITH silver AS (FROM silver_history)
$largest_latest_sales
