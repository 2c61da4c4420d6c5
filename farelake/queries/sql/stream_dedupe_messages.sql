-- uses: valid_messages
SELECT DISTINCT * EXCLUDE (msg_partition, msg_offset, msg_timestamp, arrival) FROM valid_messages
