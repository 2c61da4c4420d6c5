-- uses: latest_rides, event_keys, map_entries, delivered_entries
WITH attributes(attribute, key_column, source) AS (
    VALUES ('ride_status_name', 'ride_status_id', 'map_ride_statuses'),
        ('payment_method_name', 'payment_method_id', 'map_payment_methods'),
        ('cancellation_reason_name', 'cancellation_reason_id', 'map_cancellation_reasons'),
        ('vehicle_type', 'vehicle_type_id', 'map_vehicle_types'),
        ('vehicle_make', 'vehicle_make_id', 'map_vehicle_makes'),
        ('pickup_city_name', 'pickup_city_id', 'map_cities'),
        ('dropoff_city_name', 'dropoff_city_id', 'map_cities')
), compared AS (
    SELECT
        ride_id, attribute, key_value,
        (SELECT min(name) FROM map_entries m
            WHERE m.key_column = k.key_column AND m.key_value = k.key_value) AS old_name,
        (SELECT min(name) FROM delivered_entries d
            WHERE d.source = a.source AND d.id = k.key_value) AS new_name
    FROM event_keys k JOIN attributes a USING (key_column)
    WHERE ingest_seq IN (SELECT ingest_seq FROM latest_rides)
)
SELECT * FROM compared WHERE old_name IS DISTINCT FROM new_name
