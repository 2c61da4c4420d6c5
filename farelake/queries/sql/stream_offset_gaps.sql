-- uses: message_objects
SELECT
    msg_partition,
    msg_offset + 1 AS first_missing,
    lead(msg_offset) OVER w - 1 AS last_missing,
    lead(msg_offset) OVER w - msg_offset - 1 AS missing_offsets,
    msg_timestamp AS seen_before,
    lead(msg_timestamp) OVER w AS seen_after
FROM message_objects
WINDOW w AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_offsets > 0
