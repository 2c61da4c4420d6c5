-- uses: decoded_snapshots
SELECT
    decode(msg_key) AS event_key,
    ride.*,
    topic, msg_partition AS "partition", msg_offset AS "offset", msg_timestamp AS kafka_timestamp
FROM decoded_snapshots
WHERE file_name IS NULL
