WITH report AS ($report_figures),
verdict AS (SELECT pct_conformidade_geral >= 99 AS passed FROM report),
silver AS (
    FROM ($silver_build) WHERE (FROM verdict)
    UNION ALL
    FROM silver_history WHERE NOT (FROM verdict)
)
SELECT *, (FROM verdict) AS passed FROM ($published_figures)
