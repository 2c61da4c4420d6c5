-- uses: named_rides, ride_bands
SELECT
    ifnull(pickup_city_name, 'Unknown') AS pickup_city,
    ifnull(payment_method_name, 'Unknown') AS payment_method,
    ifnull(vehicle_type, 'Unknown') AS vehicle_type,
    time_of_day,
    count(*) AS rides,
    count(*) FILTER (is_completed) AS completed_rides,
    count(*) FILTER (is_cancelled) AS cancelled_rides,
    count(DISTINCT passenger_id) AS passengers,
    sum(earned)::DOUBLE AS revenue
FROM named_rides JOIN ride_bands USING (ride_id)
GROUP BY CUBE (1, 2, 3, 4)
HAVING rides > 0
