WITH arrived AS (
    SELECT $event_day AS event_day, count(*) AS raw_rows FROM ($typed_flagged) GROUP BY ALL
),
kept AS (SELECT $event_day AS day, count(*) AS n, $error_counts FROM ($new_load) GROUP BY ALL)
SELECT
    * EXCLUDE (day) RENAME (n AS silver_rows),
    $conformity_pct AS conformity_pct,
    $band AS band
FROM arrived JOIN kept ON event_day IS NOT DISTINCT FROM day
