WITH scored AS (
    SELECT location_region AS region, $event_day AS day, risk_score
    FROM silver_history
    WHERE NOT (dq_flag_risk_score OR dq_flag_region)
        AND isfinite(risk_score) AND timestamp IS NOT NULL
),
weeks AS (
    SELECT
        location_region, event_day,
        count(*) FILTER (day = event_day) AS scored_rows,
        [$rounded_mean FOR mean IN [
            avg(risk_score) FILTER (day = event_day),
            avg(risk_score),
            avg(risk_score) FILTER (day = event_day - 1)
        ]] AS means
    FROM (SELECT DISTINCT region AS location_region, day AS event_day FROM scored)
    JOIN scored
        ON region IS NOT DISTINCT FROM location_region AND day BETWEEN event_day - 6 AND event_day
    GROUP BY location_region, event_day
)
SELECT
    * EXCLUDE (means),
    means[1] AS avg_risk_score, means[2] AS avg_risk_score_7d, means[3] AS previous_day_avg
FROM weeks
