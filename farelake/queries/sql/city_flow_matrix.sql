-- uses: named_rides
WITH pairs AS (
    SELECT
        ifnull(pickup_city_name, 'Unknown') AS pickup_city,
        ifnull(dropoff_city_name, 'Unknown') AS dropoff_city,
        count(*) AS rides,
        sum(total_fare) AS revenue,
        avg(distance_miles) FILTER (distance_miles > 0) AS avg_miles
    FROM named_rides
    WHERE is_completed
    GROUP BY ALL
)
SELECT
    p.*,
    100 * p.rides / sum(p.rides) OVER (PARTITION BY p.pickup_city) AS pct_of_origin,
    p.rides - ifnull(back.rides, 0) AS net_rides
FROM pairs p
LEFT JOIN pairs back ON back.pickup_city = p.dropoff_city AND back.dropoff_city = p.pickup_city
