-- uses: named_rides
SELECT
    ride_id, confirmation_number, passenger_id, driver_id, vehicle_id, vehicle_type_id,
    vehicle_make_id, payment_method_id, ride_status_id, cancellation_reason_id, pickup_city_id,
    dropoff_city_id,
    strftime(booking_timestamp, '%Y%m%d')::INTEGER AS booking_date_key,
    strftime(pickup_timestamp, '%Y%m%d')::INTEGER AS pickup_date_key,
    ride_status_name, payment_method_name, cancellation_reason_name, vehicle_type, vehicle_make,
    pickup_city_name, dropoff_city_name, booking_timestamp, pickup_timestamp, dropoff_timestamp,
    booking_date, booking_hour, pickup_latitude, pickup_longitude, dropoff_latitude,
    dropoff_longitude, distance_miles, duration_minutes, base_fare, distance_fare, time_fare,
    subtotal, tip_amount, total_fare, surge_multiplier, rating, driver_rating, wait_minutes,
    round((floor(epoch(dropoff_timestamp)) - floor(epoch(pickup_timestamp))) / 60, 2)
        AS actual_ride_minutes,
    CASE WHEN distance_miles > 0 THEN total_fare / distance_miles END AS fare_per_mile,
    is_completed, is_cancelled,
    event_ts AS ride_event_ts
FROM named_rides
