-- The entries of all maps, under the ride column that points to them.
SELECT 'ride_status_id' AS key_column, ride_status_id AS key_value, ride_status AS name
FROM map_ride_statuses
UNION ALL
SELECT 'cancellation_reason_id', cancellation_reason_id, cancellation_reason
FROM map_cancellation_reasons
UNION ALL SELECT 'payment_method_id', payment_method_id, payment_method FROM map_payment_methods
UNION ALL SELECT 'vehicle_make_id', vehicle_make_id, vehicle_make FROM map_vehicle_makes
UNION ALL SELECT 'vehicle_type_id', vehicle_type_id, vehicle_type FROM map_vehicle_types
UNION ALL SELECT 'pickup_city_id', city_id, city FROM map_cities
UNION ALL SELECT 'dropoff_city_id', city_id, city FROM map_cities
