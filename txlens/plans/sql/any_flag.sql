(dq_flag_amount OR dq_flag_risk_score OR dq_flag_region)
