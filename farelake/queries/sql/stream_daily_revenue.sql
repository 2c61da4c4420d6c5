-- uses: ride_outcomes
SELECT
    booking_date, pickup_city_id,
    count(*) AS rides,
    count(*) FILTER (is_completed) AS completed_rides,
    count(*) FILTER (is_cancelled) AS cancelled_rides,
    ifnull(sum(earned), 0)::DOUBLE AS revenue,
    ifnull(sum(tip_amount::DECIMAL(28, 8)) FILTER (is_completed), 0)::DOUBLE AS tips
FROM ride_outcomes
GROUP BY ALL
