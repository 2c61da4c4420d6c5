-- uses: latest_rides, dim_driver, dim_passenger, vehicle_versions, dim_city, dim_payment_method
-- uses: dim_ride_status, dim_cancellation_reason
WITH checks AS (
    SELECT ride_id, unnest([
        ('driver_id', driver_id, driver_id IN (SELECT driver_id FROM dim_driver)),
        ('passenger_id', passenger_id, passenger_id IN (SELECT passenger_id FROM dim_passenger)),
        ('vehicle_id', vehicle_id, vehicle_id IN (SELECT vehicle_id FROM vehicle_versions)),
        ('pickup_city_id', pickup_city_id::TEXT, pickup_city_id IN (SELECT city_id FROM dim_city)),
        ('dropoff_city_id', dropoff_city_id::TEXT,
            dropoff_city_id IN (SELECT city_id FROM dim_city)),
        ('payment_method_id', payment_method_id::TEXT,
            payment_method_id IN (SELECT payment_method_id FROM dim_payment_method)),
        ('ride_status_id', ride_status_id::TEXT,
            ride_status_id IN (SELECT ride_status_id FROM dim_ride_status)),
        ('cancellation_reason_id', cancellation_reason_id::TEXT,
            cancellation_reason_id IN (SELECT cancellation_reason_id FROM dim_cancellation_reason)),
        ('booking_date_key', booking_date::TEXT, year(booking_date) BETWEEN 2024 AND 2027),
        ('pickup_date_key', pickup_timestamp::DATE::TEXT,
            year(pickup_timestamp) BETWEEN 2024 AND 2027)
    ]::STRUCT(key_column TEXT, key_value TEXT, found BOOLEAN)[], recursive := true)
    FROM (FROM latest_rides UNION ALL BY NAME SELECT NULL AS ride_id)
)
SELECT
    key_column,
    count(ride_id) FILTER (key_value IS NULL) AS null_rides,
    count(*) FILTER (found) AS matched_rides,
    count(key_value) FILTER (found IS NOT TRUE) AS orphan_rides,
    count(DISTINCT key_value) FILTER (found IS NOT TRUE) AS orphan_keys
FROM checks
GROUP BY key_column
