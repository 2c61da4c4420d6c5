-- uses: valid_events
SELECT
    e.* EXCLUDE (ingest_ts, event_ts),
    ride_status, cancellation_reason, payment_method, vehicle_make, vehicle_type,
    pickup.city AS pickup_city_name, dropoff.city AS dropoff_city_name
FROM valid_events e
LEFT JOIN map_ride_statuses s ON s.ride_status_id = e.ride_status_id
LEFT JOIN map_cancellation_reasons r ON r.cancellation_reason_id = e.cancellation_reason_id
LEFT JOIN map_payment_methods p ON p.payment_method_id = e.payment_method_id
LEFT JOIN map_vehicle_makes m ON m.vehicle_make_id = e.vehicle_make_id
LEFT JOIN map_vehicle_types t ON t.vehicle_type_id = e.vehicle_type_id
LEFT JOIN map_cities pickup ON pickup.city_id = e.pickup_city_id
LEFT JOIN map_cities dropoff ON dropoff.city_id = e.dropoff_city_id
