-- Each message of the feed once, typed and flagged.
WITH raw AS (SELECT DISTINCT * FROM transaction_feed)
FROM ($typed_rows)
