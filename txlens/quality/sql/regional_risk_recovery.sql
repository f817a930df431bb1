WITH stated AS (FROM silver_history WHERE NOT dq_flag_region AND location_region IS NOT NULL),
usual AS (
    SELECT DISTINCT ON (sending_address) sending_address, location_region AS usual_region
    FROM (SELECT sending_address, location_region, count(*) AS uses FROM stated GROUP BY ALL)
    ORDER BY uses DESC, location_region
),
located AS (
    FROM stated
    UNION ALL BY NAME
    SELECT silver_history.* REPLACE (usual_region AS location_region)
    FROM silver_history JOIN usual USING (sending_address)
    WHERE dq_flag_region
),
regions AS (
    SELECT
        location_region,
        count(score) FILTER (NOT dq_flag_region) AS scored_rows,
        avg(score) FILTER (NOT dq_flag_region) AS stated_mean,
        count(score) FILTER (dq_flag_region) AS recovered_rows,
        avg(score) AS overall_mean
    FROM (
        SELECT *, if(NOT dq_flag_risk_score AND isfinite(risk_score), risk_score, NULL) AS score
        FROM located
    )
    GROUP BY ALL
)
SELECT
    location_region,
    scored_rows,
    (SELECT $rounded_mean FROM (SELECT stated_mean AS mean)) AS avg_risk_score,
    recovered_rows,
    (SELECT $rounded_mean FROM (SELECT overall_mean AS mean)) AS avg_with_recovered
FROM regions
