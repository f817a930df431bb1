WITH messages AS (SELECT *, (received_at AT TIME ZONE 'UTC')::DATE AS arrival FROM ($typed_feed)),
silver AS (
    SELECT DISTINCT ON (load_day, timestamp_unix, sending_address, receiving_address) *
    FROM (SELECT DISTINCT arrival AS load_day FROM messages) JOIN messages ON arrival <= load_day
    ORDER BY $is_fraud DESC, $lowest_row_first
)
SELECT load_day, location_region, scored_rows, $rounded_mean AS avg_risk_score
FROM (
    SELECT load_day, location_region, count(risk_score) AS scored_rows, avg(risk_score) AS mean
    FROM silver
    WHERE NOT (dq_flag_risk_score OR dq_flag_region)
    GROUP BY ALL
)
