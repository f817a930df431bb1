WITH counted AS (SELECT column_name, cell, count(*) AS n FROM ($raw_cells) GROUP BY ALL)
SELECT
    column_name,
    coalesce(max(n) FILTER (cell IS NULL), 0) AS null_count,
    count(cell) AS distinct_count,
    min(length(cell))::INTEGER AS min_length,
    max(length(cell))::INTEGER AS max_length,
    first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    max(n) FILTER (cell IS NOT NULL) AS top_count
FROM (SELECT column_name FROM (DESCRIBE bronze_transactions))
LEFT JOIN counted USING (column_name)
GROUP BY ALL
