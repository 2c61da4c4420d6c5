-- Per dead letter, the first repair whose value would be accepted.
-- uses apart: stream_dead_letters
SELECT msg_partition, msg_offset, repair_id, msg_value, doc ->> 'ride_id' AS ride_id
FROM (
    SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS doc
    FROM (SELECT *, try(decode(msg_value)) AS text FROM repaired_messages)
)
SEMI JOIN stream_dead_letters USING (msg_partition, msg_offset)
WHERE json_type(doc -> 'ride_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
    AND ifnull(try_cast((doc -> 'total_fare')::VARCHAR AS DOUBLE), 0) >= 0
QUALIFY repair_id = min(repair_id) OVER (PARTITION BY msg_partition, msg_offset)
