-- Every cell of the raw export, with a number for its row.
FROM (SELECT row_number() OVER () AS line, * FROM bronze_transactions)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line))))
