WITH timed AS (
    SELECT sending_address, timestamp, epoch_us(timestamp) AS clock, $positive_amount AS paid
    FROM silver_history
    WHERE sending_address IS NOT NULL AND timestamp IS NOT NULL
)
SELECT DISTINCT ON (sending_address, timestamp)
    sending_address, timestamp,
    count(*) OVER (sender RANGE 3599999999 PRECEDING) AS rows_1h,
    count(*) OVER (sender RANGE 86399999999 PRECEDING) AS rows_24h,
    sum(paid) OVER (sender RANGE 86399999999 PRECEDING) AS amount_24h,
    (clock - max(clock) OVER (sender RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) // 1000000
        AS seconds_since_previous
FROM timed
WINDOW sender AS (PARTITION BY sending_address ORDER BY clock)
