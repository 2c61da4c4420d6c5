-- Rides with the smallest name of each of their ids, and their bands.
-- uses: ride_outcomes
SELECT
    *,
    (SELECT min(payment_method) FROM map_payment_methods m
        WHERE m.payment_method_id = r.payment_method_id) AS payment_method_name,
    (SELECT min(cancellation_reason) FROM map_cancellation_reasons m
        WHERE m.cancellation_reason_id = r.cancellation_reason_id) AS cancellation_reason_name,
    (SELECT min(m.vehicle_type) FROM map_vehicle_types m
        WHERE m.vehicle_type_id = r.vehicle_type_id) AS vehicle_type,
    (SELECT min(m.vehicle_make) FROM map_vehicle_makes m
        WHERE m.vehicle_make_id = r.vehicle_make_id) AS vehicle_make,
    (SELECT min(city) FROM map_cities WHERE city_id = r.pickup_city_id) AS pickup_city_name,
    (SELECT min(city) FROM map_cities WHERE city_id = r.dropoff_city_id) AS dropoff_city_name
FROM ride_outcomes r
