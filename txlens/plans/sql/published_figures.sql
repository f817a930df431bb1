-- The relation `report` and the Gold tables of the relation `silver`, as one list of figures.
SELECT 'report' AS output_name, item, figure, NULL::TIMESTAMPTZ AS timestamp
FROM (UNPIVOT (SELECT COLUMNS(*)::DOUBLE FROM report) ON COLUMNS(*) INTO NAME item VALUE figure)
UNION ALL
SELECT 'regional_risk', *, NULL FROM ($mean_risk)
UNION ALL
SELECT 'top_receivers', * FROM ($largest_latest_sales)
