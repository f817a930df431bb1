WITH typed AS ($typed_flagged)
FROM ($surviving_rows)
