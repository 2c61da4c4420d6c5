-- uses: decoded_snapshots
SELECT
    msg_partition, msg_offset, msg_timestamp,
    CASE
        WHEN ifnull(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN NOT well_formed THEN 'malformed'
        WHEN ride.ride_id IS NULL THEN 'missing_ride_id'
        WHEN ride.total_fare < 0 THEN 'negative_fare'
    END AS reason,
    octet_length(msg_value)::INTEGER AS payload_bytes
FROM decoded_snapshots
WHERE file_name IS NULL AND reason IS NOT NULL
