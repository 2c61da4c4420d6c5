-- uses: named_rides
SELECT
    ifnull(vehicle_type, 'Unknown') AS vehicle_type,
    ifnull(vehicle_make, 'Unknown') AS vehicle_make,
    count(*) AS completed_rides,
    count(DISTINCT vehicle_id) AS vehicles,
    sum(total_fare) AS revenue,
    sum(total_fare) FILTER (distance_miles > 0)
        / sum(distance_miles) FILTER (distance_miles > 0 AND total_fare IS NOT NULL)
        AS revenue_per_mile,
    avg(rating) AS avg_rating
FROM named_rides
WHERE is_completed
GROUP BY ALL
