-- uses: event_keys, map_entries
WITH repeated AS (
    SELECT key_column, key_value, count(*) AS map_rows, count(DISTINCT name) AS distinct_names
    FROM map_entries
    WHERE key_value IS NOT NULL
    GROUP BY ALL
    HAVING map_rows > 1
)
SELECT
    repeated.*, count(ingest_seq) AS event_count, count(ingest_seq) * (map_rows - 1) AS extra_rows
FROM repeated LEFT JOIN event_keys USING (key_column, key_value)
GROUP BY 1, 2, 3, 4
