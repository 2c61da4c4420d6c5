-- History rows and then messages, in the shape of the event log.
-- uses: decoded_snapshots
SELECT
    row_number() OVER (
        ORDER BY file_name NULLS LAST, file_position, msg_timestamp, msg_partition, msg_offset
    ) AS ingest_seq,
    msg_timestamp AS ingest_ts,
    ride.*
FROM decoded_snapshots
