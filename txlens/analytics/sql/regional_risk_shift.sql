WITH scores AS (
    FROM (
        SELECT *, false AS is_new FROM silver_history
        UNION ALL
        SELECT *, true FROM ($silver_build)
    )
    WHERE NOT (dq_flag_risk_score OR dq_flag_region) AND isfinite(risk_score)
),
segments AS (
    SELECT
        location_region,
        count(*) FILTER (NOT is_new) AS old_count,
        count(*) FILTER (is_new) AS new_count,
        coalesce(avg(risk_score) FILTER (NOT is_new), avg(risk_score)) AS old_score,
        coalesce(avg(risk_score) FILTER (is_new), avg(risk_score)) AS new_score
    FROM scores
    GROUP BY location_region, transaction_type
),
shares AS (
    SELECT
        *,
        old_count / nullif(sum(old_count) OVER (PARTITION BY location_region), 0) AS old_share,
        new_count / nullif(sum(new_count) OVER (PARTITION BY location_region), 0) AS new_share
    FROM segments
)
SELECT
    location_region,
    sum(old_count)::BIGINT AS old_rows,
    sum(new_count)::BIGINT AS new_rows,
    sum(old_share * old_score) AS old_mean,
    sum(new_share * new_score) AS new_mean,
    sum((new_share - old_share) * (old_score + new_score) / 2) AS mix_effect,
    sum((new_score - old_score) * (old_share + new_share) / 2) AS score_effect
FROM shares
GROUP BY ALL
