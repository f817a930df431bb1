WITH broken AS (
    SELECT rule_id, line
    FROM sentinel_rules AS rules
    JOIN ($raw_cells) AS cells
        ON rules.column_name = cells.column_name AND sentinel IS NOT DISTINCT FROM cell
),
counted AS (
    SELECT
        rules.*,
        CASE WHEN column_name IN (SELECT column_name FROM (DESCRIBE bronze_transactions))
            THEN (SELECT count(*) FROM broken WHERE broken.rule_id = rules.rule_id)
        END AS problem_rows
    FROM sentinel_rules AS rules
    UNION ALL
    SELECT NULL, NULL, NULL, count(DISTINCT line) FROM broken
)
SELECT rule_id, column_name, sentinel, problem_rows AS error_rows, $conformity_pct AS conformity_pct
FROM (SELECT *, (SELECT nullif(count(*), 0) FROM bronze_transactions) AS n FROM counted)
