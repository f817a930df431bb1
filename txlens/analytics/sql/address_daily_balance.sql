WITH days AS (
    SELECT
        address, $event_day AS event_day,
        sum(if(sent, 0, $cents)) AS inflow,
        sum(if(sent, $cents, 0)) AS outflow
    FROM ($address_sides)
    WHERE address IS NOT NULL AND other IS NOT NULL AND timestamp IS NOT NULL
        AND isfinite(amount) AND amount >= 0.01 AND amount < 1e12
    GROUP BY ALL
)
SELECT *, sum(inflow - outflow) OVER (PARTITION BY address ORDER BY event_day) AS balance
FROM days
