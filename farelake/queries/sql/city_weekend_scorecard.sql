-- uses: period_rides
SELECT
    ifnull((SELECT min(city) FROM map_cities WHERE city_id = pickup_city_id), 'Unknown')
        AS pickup_city,
    strftime(booking_date, '%Y-%m') AS year_month,
    isodow(booking_date) > 5 AS is_weekend,
    count(*) AS rides,
    count(*) FILTER (is_cancelled) AS cancelled_rides,
    sum(earned)::DOUBLE AS revenue,
    avg(surge_multiplier) AS avg_surge
FROM period_rides
GROUP BY 1, 2, 3
