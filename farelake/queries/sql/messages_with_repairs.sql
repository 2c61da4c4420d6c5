-- The messages, and in the place of each repaired dead letter also its repair.
-- uses: chosen_repairs
FROM main.ride_messages
UNION ALL BY NAME
SELECT m.* REPLACE (r.msg_value AS msg_value)
FROM main.ride_messages m JOIN chosen_repairs r USING (msg_partition, msg_offset)
