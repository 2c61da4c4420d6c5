-- One row per valid event and non-null map id.
-- uses: valid_events
SELECT ingest_seq, ingest_ts, ride_id, key_column, key_value
FROM valid_events
UNPIVOT (key_value FOR key_column IN (
    ride_status_id, cancellation_reason_id, payment_method_id, vehicle_make_id, vehicle_type_id,
    pickup_city_id, dropoff_city_id
))
