count(*) FILTER (dq_flag_amount) AS amount_errors,
count(*) FILTER (dq_flag_risk_score) AS risk_score_errors,
count(*) FILTER (dq_flag_region) AS region_errors,
count(*) FILTER ($any_flag) AS problem_rows
