-- uses: logged_events
SELECT
    * EXCLUDE (ingest_ts, event_ts),
    ride_id IS NULL AS missing_ride_id,
    (total_fare < 0) IS TRUE AS negative_fare
FROM logged_events
WHERE missing_ride_id OR negative_fare
