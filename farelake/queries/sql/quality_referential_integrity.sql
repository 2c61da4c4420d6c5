-- uses: event_keys, map_entries
SELECT
    key_column, key_value, count(*) AS event_count, count(DISTINCT ride_id) AS rides,
    min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen
FROM event_keys ANTI JOIN map_entries USING (key_column, key_value)
GROUP BY ALL
