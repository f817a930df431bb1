WITH report AS ($report_figures),
silver AS (FROM ($silver_build) WHERE (SELECT pct_conformidade_geral >= 95 FROM report))
$published_figures
