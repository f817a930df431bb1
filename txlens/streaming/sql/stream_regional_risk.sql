WITH placed AS (
    SELECT *, to_timestamp((floor(timestamp_unix / 21600) - unnest(range(4))) * 21600) AS start
    FROM ($typed_feed)
    WHERE timestamp IS NOT NULL AND isfinite(risk_score) AND NOT dq_flag_region
)
SELECT start AS window_start, location_region, messages, $rounded_mean AS avg_risk_score
FROM (
    SELECT start, location_region, count(*) AS messages, avg(risk_score) AS mean
    FROM placed
    GROUP BY ALL
)
