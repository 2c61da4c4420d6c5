-- The event log followed by the valid messages in arrival order.
-- uses: logged_events AS first_load, valid_messages
SELECT * EXCLUDE (event_ts) FROM first_load
UNION ALL BY NAME
SELECT
    (SELECT coalesce(max(ingest_seq), 0) FROM first_load) + arrival AS ingest_seq,
    * EXCLUDE (arrival, msg_partition, msg_offset, msg_timestamp)
FROM valid_messages
