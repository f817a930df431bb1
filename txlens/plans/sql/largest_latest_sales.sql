FROM ($latest_sales)
ORDER BY amount DESC NULLS LAST, receiving_address NULLS LAST
LIMIT 3
