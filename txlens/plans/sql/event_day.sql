CAST(timestamp AT TIME ZONE 'UTC' AS DATE)
