amount NULLS LAST, transaction_type NULLS LAST, location_region NULLS LAST, ip_prefix NULLS LAST,
login_frequency NULLS LAST, session_duration NULLS LAST, purchase_pattern NULLS LAST,
age_group NULLS LAST, risk_score NULLS LAST, anomaly NULLS LAST, dq_flag_amount NULLS LAST,
dq_flag_risk_score NULLS LAST, dq_flag_region NULLS LAST
