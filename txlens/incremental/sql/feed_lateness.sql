WITH raw AS (SELECT *, count(*) AS copies FROM transaction_feed GROUP BY ALL),
delays AS (
    SELECT
        copies,
        (received_at AT TIME ZONE 'UTC')::DATE AS load_day,
        $event_day AS day,
        floor(epoch(received_at)) - epoch(timestamp) AS delay
    FROM ($typed_rows)
)
SELECT
    load_day,
    count(*) AS messages,
    sum(copies - 1)::BIGINT AS redeliveries,
    count(*) FILTER (delay IS NULL) AS untimed,
    count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay BETWEEN 0 AND 3600) AS within_hour,
    count(*) FILTER (delay BETWEEN 3601 AND 86400) AS within_day,
    count(*) FILTER (delay > 86400) AS over_day,
    count(DISTINCT day) FILTER (day < load_day) AS past_days_touched
FROM delays
GROUP BY load_day
