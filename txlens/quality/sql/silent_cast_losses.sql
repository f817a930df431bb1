WITH raw AS (
    SELECT
        *,
        [timestamp, nullif(amount, 'none'), ip_prefix, login_frequency, session_duration,
            nullif(risk_score, 'none')] AS texts
    FROM bronze_transactions
),
cells AS (
    SELECT
        unnest(['timestamp', 'amount', 'ip_prefix', 'login_frequency', 'session_duration',
            'risk_score']) AS column_name,
        unnest(texts) AS raw_value,
        unnest([timestamp IS NULL, amount IS NULL, ip_prefix IS NULL, login_frequency IS NULL,
            session_duration IS NULL, risk_score IS NULL]) AS lost
    FROM ($typed_rows)
)
SELECT
    column_name, raw_value, count(*) AS row_count,
    (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS column_losses
FROM cells
WHERE lost AND raw_value IS NOT NULL
GROUP BY column_name, raw_value
