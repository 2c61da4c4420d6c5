-- History rows, then the event log, then the messages, numbered in that order.
-- uses: events_then_messages
SELECT
    row_number() OVER (ORDER BY file_name NULLS LAST, file_position, ingest_seq) AS ingest_seq,
    * EXCLUDE (ingest_seq, file_name, file_position)
FROM (
    SELECT file_name, file_position, ride.* FROM decoded_snapshots WHERE file_name IS NOT NULL
    UNION ALL BY NAME
    FROM events_then_messages
)
