WITH facts AS (
    SELECT sending_address, receiving_address, 1 AS number FROM silver_history
    UNION ALL SELECT sending_address, receiving_address, 2 FROM ($silver_build)
),
uses AS (
    SELECT sending_address AS address, number, true AS sent FROM facts
    UNION ALL SELECT receiving_address, number, false FROM facts
    UNION ALL SELECT NULL, 0, NULL
)
SELECT
    address,
    row_number() OVER (ORDER BY min(number), address) - 1 AS address_key,
    min(number) AS first_load,
    count(*) FILTER (sent) AS sent_facts,
    count(*) FILTER (NOT sent) AS received_facts
FROM uses
GROUP BY address
