-- uses: silver_obt, latest_rides
WITH copies AS (
    SELECT 'ride_events' AS table_name, ride_id, count(*) AS n FROM ride_events GROUP BY ride_id
    UNION ALL SELECT 'silver_obt', ride_id, count(*) FROM silver_obt GROUP BY ride_id
    UNION ALL SELECT 'fact_rides', ride_id, count(*) FROM latest_rides GROUP BY ride_id
)
SELECT
    table_name,
    ifnull(sum(n), 0)::BIGINT AS row_count,
    ifnull(sum(n) FILTER (ride_id IS NULL), 0)::BIGINT AS null_ride_ids,
    count(ride_id) AS distinct_ride_ids,
    count(ride_id) FILTER (n > 1) AS repeated_ride_ids,
    row_count = distinct_ride_ids AS is_unique
FROM (VALUES ('ride_events'), ('silver_obt'), ('fact_rides')) layers(table_name)
LEFT JOIN copies USING (table_name)
GROUP BY table_name
