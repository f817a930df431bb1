SELECT * RENAME (n AS messages), $conformity_pct AS conformity_pct, $band AS band
FROM (
    SELECT
        date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
        count(*) AS n, $error_counts
    FROM ($typed_feed)
    GROUP BY ALL
)
