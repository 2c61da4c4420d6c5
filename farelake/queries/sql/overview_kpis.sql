-- uses: period_rides
SELECT
    count(*) AS rides,
    count(*) FILTER (is_completed) AS completed_rides,
    count(*) FILTER (is_cancelled) AS cancelled_rides,
    count(DISTINCT passenger_id) AS passengers,
    count(DISTINCT driver_id) AS drivers,
    sum(earned)::DOUBLE AS revenue,
    sum(tip_amount) FILTER (is_completed) AS tips,
    sum(distance_miles) FILTER (is_completed) AS miles,
    avg(earned) AS avg_fare,
    avg(surge_multiplier) AS avg_surge,
    avg(rating) AS avg_rating,
    100 * cancelled_rides / nullif(rides, 0) AS cancellation_rate_pct,
    100 * count(*) FILTER (tip_amount > 0) / nullif(rides, 0) AS tipped_pct
FROM period_rides
