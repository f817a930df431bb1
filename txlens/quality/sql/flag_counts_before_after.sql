WITH staged AS (
    SELECT false AS deduplicated, * FROM ($typed_flagged)
    UNION ALL
    SELECT true, * FROM ($new_load)
),
outcomes AS (
    SELECT
        deduplicated,
        unnest(['amount', 'risk_score', 'region', 'any']) AS rule_name,
        unnest([dq_flag_amount, dq_flag_risk_score, dq_flag_region, $any_flag]) AS raised
    FROM staged
)
SELECT
    rule_name,
    count(*) FILTER (NOT deduplicated) AS rows_before,
    count(*) FILTER (NOT deduplicated AND raised) AS flagged_before,
    count(*) FILTER (NOT deduplicated AND raised IS NULL) AS unknown_before,
    count(*) FILTER (deduplicated) AS rows_after,
    count(*) FILTER (deduplicated AND raised) AS flagged_after,
    count(*) FILTER (deduplicated AND raised IS NULL) AS unknown_after
FROM (SELECT unnest(['amount', 'risk_score', 'region', 'any']) AS rule_name)
LEFT JOIN outcomes USING (rule_name)
GROUP BY ALL
