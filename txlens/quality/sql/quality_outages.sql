WITH hourly AS (
    SELECT floor(timestamp_unix / 3600)::BIGINT AS hour_number, count(*) AS n, $error_counts
    FROM ($new_load)
    WHERE timestamp IS NOT NULL
    GROUP BY ALL
),
failing AS (
    SELECT *, hour_number - row_number() OVER (ORDER BY hour_number) AS run
    FROM hourly
    WHERE $conformity_pct < 95
),
runs AS (
    SELECT
        to_timestamp(min(hour_number) * 3600) AS started_at,
        to_timestamp(max(hour_number + 1) * 3600) AS ended_at,
        count(*) AS hours,
        sum(COLUMNS(* EXCLUDE (hour_number, run)))::BIGINT
    FROM failing
    GROUP BY run
    HAVING count(*) >= 2
)
SELECT * RENAME (n AS silver_rows), $conformity_pct AS conformity_pct, $band AS band FROM runs
