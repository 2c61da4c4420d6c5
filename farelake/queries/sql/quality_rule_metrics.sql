-- uses: logged_events, event_keys, map_entries
WITH rules(rule_name, layer, action) AS (
    VALUES ('ride_id_not_null', 'bronze', 'drop'), ('total_fare_not_negative', 'bronze', 'drop'),
        ('pickup_not_before_booking', 'silver', 'warn'), ('map_keys_known', 'silver', 'warn')
), orphaned AS (
    SELECT ingest_seq FROM event_keys ANTI JOIN map_entries USING (key_column, key_value)
), checks(ingest_date, rule_name, holds) AS (
    SELECT ingest_ts::DATE, 'ride_id_not_null', ride_id IS NOT NULL FROM logged_events
    UNION ALL
    SELECT ingest_ts::DATE, 'total_fare_not_negative', total_fare >= 0 FROM logged_events
    UNION ALL
    SELECT ingest_ts::DATE, 'pickup_not_before_booking', pickup_timestamp >= booking_timestamp
    FROM valid_events
    UNION ALL
    SELECT ingest_ts::DATE, 'map_keys_known', ingest_seq NOT IN (FROM orphaned) FROM valid_events
)
SELECT
    ingest_date, rule_name, layer, action,
    count(checks.rule_name) AS checked,
    count(*) FILTER (holds) AS passed,
    count(*) FILTER (NOT holds) AS failed,
    checked - passed - failed AS unknown_count,
    100 * failed / nullif(checked, 0) AS failed_pct
FROM (SELECT DISTINCT ingest_ts::DATE AS ingest_date, rules.* FROM logged_events, rules)
LEFT JOIN checks USING (ingest_date, rule_name)
GROUP BY ingest_date, rule_name, layer, action
