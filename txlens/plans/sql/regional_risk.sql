WITH silver AS (FROM silver_history)
$mean_risk
