WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY address) AS victims
    FROM (
        SELECT DISTINCT receiving_address AS address, sending_address AS victim
        FROM silver_history
        WHERE $is_fraud AND sending_address IS NOT NULL AND receiving_address IS NOT NULL
    )
    QUALIFY victims >= 3
)
SELECT
    a.address AS address_a,
    b.address AS address_b,
    count(*) AS shared_victims,
    count(*) / (a.victims + b.victims - count(*)) AS similarity
FROM links AS a JOIN links AS b ON a.victim = b.victim AND a.address < b.address
GROUP BY a.address, b.address, a.victims, b.victims
HAVING similarity >= 0.3
