-- Types and flags for the relation `raw`. Any further columns of it follow unchanged.
WITH parsed AS (
    SELECT
        * EXCLUDE (timestamp, login_frequency, session_duration, amount, ip_prefix, risk_score),
        CASE
            WHEN regexp_full_match(
                COLUMNS(['timestamp', 'login_frequency', 'session_duration']),
                '[[:space:]]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[[:space:]]*'
            )
            THEN TRY_CAST(regexp_replace(
                COLUMNS(['timestamp', 'login_frequency', 'session_duration']),
                '(?s)[[:space:]]*([+-]?)([0-9]*).*', '\10\2'
            ) AS BIGINT)
        END AS "\0",
        CASE
            WHEN NOT contains(COLUMNS(['amount', 'ip_prefix', 'risk_score']), '_')
            THEN TRY_CAST(COLUMNS(['amount', 'ip_prefix', 'risk_score']) AS DOUBLE)
        END AS "\0",
        raw.amount = 'none' AS dq_flag_amount,
        raw.risk_score = 'none' AS dq_flag_risk_score,
        raw.location_region = '0' AS dq_flag_region
    FROM raw
)
SELECT
    CASE WHEN parsed.timestamp BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp(parsed.timestamp * 1000000) AT TIME ZONE 'UTC'
    END AS timestamp,
    parsed.timestamp AS timestamp_unix,
    sending_address, receiving_address, amount, transaction_type, location_region, ip_prefix,
    TRY_CAST(login_frequency AS INTEGER) AS login_frequency,
    TRY_CAST(session_duration AS INTEGER) AS session_duration,
    purchase_pattern, age_group, risk_score, anomaly,
    * EXCLUDE (
        timestamp, sending_address, receiving_address, amount, transaction_type, location_region,
        ip_prefix, login_frequency, session_duration, purchase_pattern, age_group, risk_score,
        anomaly
    )
FROM parsed
