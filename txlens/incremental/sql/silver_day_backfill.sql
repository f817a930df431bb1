WITH stored AS (SELECT *, $event_day AS day, false AS incoming FROM silver_history),
late AS (
    SELECT * EXCLUDE (timestamp_unix), $event_day AS day, true AS incoming
    FROM ($typed_flagged)
    WHERE day IN (SELECT day FROM stored)
),
sides AS (FROM stored SEMI JOIN late USING (day) UNION ALL FROM late),
staged AS (
    SELECT 'before' AS stage, day, transaction_type FROM stored
    UNION ALL SELECT 'late', day, transaction_type FROM late
    UNION ALL SELECT 'after', day, transaction_type FROM stored ANTI JOIN late USING (day)
    UNION ALL SELECT 'after', day, transaction_type FROM ($merge_survivors)
)
SELECT
    day AS event_day,
    count(*) FILTER (stage = 'late') AS late_rows,
    late_rows > 0 AS rewritten,
    count(*) FILTER (stage = 'before') AS rows_before,
    count(*) FILTER (stage = 'after') AS rows_after,
    count(*) FILTER (stage = 'after' AND $is_fraud) AS fraud_rows_after
FROM staged
GROUP BY day
