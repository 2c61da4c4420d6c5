-- Messages with their JSON object; null if the value is none.
SELECT
    * REPLACE (make_timestamp(epoch_us(msg_timestamp)) AS msg_timestamp),
    CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text::JSON END AS doc
FROM (SELECT *, try(decode(msg_value)) AS text FROM ride_messages)
