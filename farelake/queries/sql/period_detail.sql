-- The ride detail for the days in report_days.
-- uses: report_days, fact_rides, ride_bands, driver_revenue_rank
-- uses: dim_driver, dim_passenger, vehicle_versions
WITH rides AS (
    SELECT * REPLACE (
        ifnull(cancellation_reason_name, 'Not cancelled') AS cancellation_reason_name,
        ifnull(vehicle_type, 'Unknown') AS vehicle_type,
        ifnull(vehicle_make, 'Unknown') AS vehicle_make
    )
    FROM fact_rides JOIN ride_bands USING (ride_id)
    WHERE booking_date IN (FROM report_days)
)
SELECT
    ride_id, rides.driver_id, rides.passenger_id, rides.vehicle_id, driver_name,
    driver.driver_rating AS driver_rating_current,
    driver_total_revenue, driver_revenue_rank, passenger_name, vehicle_model, vehicle_color,
    ride_status_name, payment_method_name, cancellation_reason_name, vehicle_type, vehicle_make,
    ifnull(pickup_city_name, 'Unknown') AS pickup_city,
    ifnull(dropoff_city_name, 'Unknown') AS dropoff_city,
    booking_date, booking_hour,
    dayname(booking_date) AS day_name,
    dayofweek(booking_date)::INTEGER + 1 AS day_of_week,
    isodow(booking_date) > 5 AS is_weekend,
    strftime(booking_date, '%Y-%m') AS year_month,
    date_trunc('week', booking_date)::DATE AS week_start_date,
    time_of_day, distance_band, surge_band, distance_miles, duration_minutes, wait_minutes,
    actual_ride_minutes, base_fare, subtotal, tip_amount, total_fare, fare_per_mile,
    surge_multiplier, rating, pickup_latitude, pickup_longitude, is_completed, is_cancelled,
    tip_amount > 0 AS is_tipped,
    (is_cancelled IS TRUE)::DOUBLE AS is_cancelled_num,
    (is_tipped IS TRUE)::DOUBLE AS is_tipped_num,
    100 * is_tipped_num AS is_tipped_pct,
    if(is_completed, total_fare, NULL) AS completed_revenue,
    if(is_completed, tip_amount, NULL) AS completed_tips,
    if(is_completed, distance_miles, NULL) AS completed_miles
FROM rides
LEFT JOIN driver_revenue_rank ranks ON ranks.driver_id = rides.driver_id
LEFT JOIN dim_driver driver ON driver.driver_id = rides.driver_id AND driver.__END_AT IS NULL
LEFT JOIN dim_passenger rider ON rider.passenger_id = rides.passenger_id AND rider.__END_AT IS NULL
LEFT JOIN vehicle_versions car ON car.vehicle_id = rides.vehicle_id AND car.__END_AT IS NULL
