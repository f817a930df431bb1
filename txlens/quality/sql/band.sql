CASE WHEN conformity_pct < 90 THEN 'critical' WHEN conformity_pct < 95 THEN 'warning' ELSE 'ok' END
