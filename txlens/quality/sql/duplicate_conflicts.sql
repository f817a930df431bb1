WITH versions AS (SELECT *, count(*) AS copies FROM ($typed_flagged) GROUP BY ALL)
SELECT
    sending_address, receiving_address, timestamp_unix,
    sum(copies)::BIGINT AS row_count,
    count(*) AS version_count,
    concat_ws(
        ',',
        if(count(DISTINCT [age_group]) > 1, 'age_group', NULL),
        if(count(DISTINCT [amount]) > 1, 'amount', NULL),
        if(count(DISTINCT [anomaly]) > 1, 'anomaly', NULL),
        if(count(DISTINCT [dq_flag_amount]) > 1, 'dq_flag_amount', NULL),
        if(count(DISTINCT [dq_flag_region]) > 1, 'dq_flag_region', NULL),
        if(count(DISTINCT [dq_flag_risk_score]) > 1, 'dq_flag_risk_score', NULL),
        if(count(DISTINCT [ip_prefix]) > 1, 'ip_prefix', NULL),
        if(count(DISTINCT [location_region]) > 1, 'location_region', NULL),
        if(count(DISTINCT [login_frequency]) > 1, 'login_frequency', NULL),
        if(count(DISTINCT [purchase_pattern]) > 1, 'purchase_pattern', NULL),
        if(count(DISTINCT [risk_score]) > 1, 'risk_score', NULL),
        if(count(DISTINCT [session_duration]) > 1, 'session_duration', NULL),
        if(count(DISTINCT [transaction_type]) > 1, 'transaction_type', NULL)
    ) AS differing_columns,
    first(transaction_type ORDER BY $is_fraud DESC, $lowest_row_first) AS kept_type,
    CASE
        WHEN count(*) = 1 THEN 'identical'
        WHEN count(*) FILTER ($is_fraud) = 1 THEN 'fraud_priority'
        ELSE 'tie_break'
    END AS decided_by
FROM versions
GROUP BY sending_address, receiving_address, timestamp_unix
HAVING row_count > 1
