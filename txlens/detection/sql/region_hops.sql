WITH sightings AS (
    SELECT DISTINCT sending_address, timestamp, location_region
    FROM silver_history
    WHERE NOT dq_flag_region
        AND sending_address IS NOT NULL AND timestamp IS NOT NULL AND location_region IS NOT NULL
),
paired AS (
    SELECT
        *,
        lag(location_region) OVER sender AS previous_region,
        epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER sender AS gap
    FROM sightings
    WINDOW sender AS (PARTITION BY sending_address ORDER BY timestamp, location_region)
)
SELECT * EXCLUDE (gap), gap // 1000000 AS gap_seconds
FROM paired
WHERE previous_region <> location_region AND gap <= 3600000000
