WITH sides AS (
    SELECT *, false AS incoming FROM silver_history
    UNION ALL
    SELECT * EXCLUDE (timestamp_unix, message_id, received_at), true FROM ($typed_feed)
)
SELECT
    * EXCLUDE (incoming, was_stored),
    CASE WHEN NOT incoming THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END
        AS merge_action
FROM ($merge_survivors)
