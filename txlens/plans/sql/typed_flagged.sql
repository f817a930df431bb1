WITH raw AS (FROM bronze_transactions)
FROM ($typed_rows)
