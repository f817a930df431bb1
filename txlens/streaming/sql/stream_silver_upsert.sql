WITH typed AS ($typed_feed)
SELECT * EXCLUDE (message_id, received_at) FROM ($surviving_rows)
