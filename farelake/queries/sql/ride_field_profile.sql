-- uses: logged_events
WITH kinds AS (
    SELECT column_name AS field_name, column_type AS kind FROM (DESCRIBE FROM ride_events)
    WHERE column_name NOT IN ('ingest_seq', 'ingest_ts')
), cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (ingest_seq, ingest_ts, event_ts))::TEXT FROM logged_events)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(*)))
), typed AS (
    SELECT
        *,
        if(kind = 'VARCHAR', cell, NULL) AS text,
        if(kind IN ('INTEGER', 'DOUBLE'), cell, NULL)::DOUBLE AS number,
        if(kind LIKE 'TIMESTAMP%', cell, NULL)::TIMESTAMP AS instant
    FROM kinds LEFT JOIN cells USING (field_name)
)
SELECT
    field_name,
    (SELECT count(*) FROM ride_events) - count(cell) AS null_count,
    count(DISTINCT text) + count(DISTINCT number) + count(DISTINCT instant) AS distinct_count,
    if(kind = 'VARCHAR', count(*) FILTER (trim(text, ' ') = ''), NULL) AS blank_count,
    max(length(text))::INTEGER AS max_length,
    min(number) AS min_number,
    max(number) AS max_number,
    min(instant) AS min_time,
    max(instant) AS max_time
FROM typed
GROUP BY field_name, kind
