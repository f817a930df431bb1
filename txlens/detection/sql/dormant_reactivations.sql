WITH days AS (
    SELECT
        sending_address,
        $event_day AS event_day,
        sum($cents) AS paid,
        count(*) FILTER ($is_fraud) AS fraud_rows
    FROM silver_history
    WHERE sending_address IS NOT NULL AND timestamp IS NOT NULL
        AND isfinite(amount) AND amount >= 0.01 AND amount < 1e12
    GROUP BY ALL
)
SELECT
    today.*,
    min(today.event_day - earlier.event_day)::INTEGER - 1 AS silent_days,
    max(earlier.paid) AS earlier_peak
FROM days AS today
JOIN days AS earlier
    ON earlier.sending_address = today.sending_address AND earlier.event_day < today.event_day
GROUP BY ALL
HAVING silent_days >= 14 AND any_value(today.paid) > earlier_peak
