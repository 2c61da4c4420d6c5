-- uses: message_objects
WITH fields AS (
    SELECT msg_timestamp, doc, unnest(list_distinct(json_keys(doc))) AS field_name
    FROM message_objects
)
SELECT
    field_name,
    CASE json_type(doc -> field_name)
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'integer'
        WHEN 'UBIGINT' THEN 'integer'
        WHEN 'DOUBLE' THEN 'number'
        ELSE ifnull(lower(json_type(doc -> field_name)), 'null')
    END AS json_type,
    field_name IN (
        SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (ingest_seq, ingest_ts) FROM ride_events)
    ) AS in_schema,
    count(*) AS messages,
    min(msg_timestamp) AS first_seen,
    max(msg_timestamp) AS last_seen
FROM fields
GROUP BY 1, 2
