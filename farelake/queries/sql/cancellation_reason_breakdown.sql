-- uses: named_rides
WITH rides AS (
    SELECT
        *,
        ifnull(pickup_city_name, 'Unknown') AS pickup_city,
        count(*) OVER (PARTITION BY pickup_city) AS city_rides,
        count(*) FILTER (is_cancelled) OVER (PARTITION BY pickup_city) AS city_cancellations
    FROM named_rides
)
SELECT
    pickup_city,
    ifnull(cancellation_reason_name, 'Unknown') AS reason,
    count(*) AS cancelled_rides,
    count(driver_id) AS after_assignment,
    count(pickup_timestamp) AS after_pickup,
    ifnull(sum(total_fare), 0) AS fees,
    100 * count(*) / max(city_cancellations) AS pct_of_city_cancellations,
    100 * count(*) / max(city_rides) AS pct_of_city_rides
FROM rides
WHERE is_cancelled
GROUP BY ALL
