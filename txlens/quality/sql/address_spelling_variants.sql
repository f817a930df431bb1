WITH counted AS (
    SELECT address, $normal_address AS normal_address, count(*) AS n
    FROM (SELECT unnest([sending_address, receiving_address]) AS address FROM bronze_transactions)
    WHERE address IS NOT NULL
    GROUP BY ALL
)
SELECT
    normal_address,
    regexp_full_match(normal_address, '0x[0-9a-f]{40}') AS well_formed,
    count(*) AS spellings,
    sum(n)::BIGINT AS uses,
    first(address ORDER BY n DESC, address) AS main_spelling,
    max(n) AS main_uses
FROM counted
GROUP BY normal_address
HAVING spellings > 1 OR NOT well_formed
