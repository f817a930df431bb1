WITH sides AS (
    SELECT false AS is_new, * FROM silver_history
    UNION ALL
    SELECT true, * FROM ($silver_build)
),
numbers AS (
    SELECT
        is_new, unnest(['amount', 'risk_score']) AS column_name, unnest([amount, risk_score]) AS x
    FROM sides
),
cuts AS (
    SELECT column_name, sorted[ceil(unnest(range(1, 10)) * len(sorted) / 10)::BIGINT] AS cut
    FROM (
        SELECT column_name, list(x ORDER BY x) AS sorted
        FROM numbers
        WHERE isfinite(x) AND NOT is_new
        GROUP BY ALL
    )
),
binned AS (
    SELECT is_new, column_name, CASE WHEN isfinite(x) THEN (
        SELECT count(*)::VARCHAR FROM cuts WHERE cuts.column_name = numbers.column_name AND cut < x
    ) END AS bin
    FROM numbers
    UNION ALL
    SELECT
        is_new,
        unnest(['transaction_type', 'location_region', 'purchase_pattern', 'age_group', 'anomaly']),
        unnest([transaction_type, location_region, purchase_pattern, age_group, anomaly])
    FROM sides
),
shares AS (
    SELECT
        column_name,
        old_rows / sum(old_rows) OVER (PARTITION BY column_name) AS old_share,
        new_rows / sum(new_rows) OVER (PARTITION BY column_name) AS new_share
    FROM (
        SELECT
            column_name,
            count(*) FILTER (NOT is_new) + 1 AS old_rows,
            count(*) FILTER (is_new) + 1 AS new_rows
        FROM binned
        GROUP BY column_name, bin
    )
)
SELECT
    column_name,
    count(old_share) AS bins,
    coalesce(sum((new_share - old_share) * ln(new_share / old_share)), 0) AS stability_index
FROM (
    SELECT unnest(['transaction_type', 'location_region', 'purchase_pattern', 'age_group',
        'anomaly', 'amount', 'risk_score']) AS column_name
)
LEFT JOIN shares USING (column_name)
GROUP BY ALL
