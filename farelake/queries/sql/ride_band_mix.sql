-- uses: ride_outcomes, ride_bands
SELECT
    time_of_day, distance_band, surge_band,
    count(*) AS rides,
    count(*) FILTER (is_cancelled) AS cancelled_rides,
    sum(earned)::DOUBLE AS revenue,
    avg(wait_minutes) AS avg_wait_minutes
FROM ride_outcomes JOIN ride_bands USING (ride_id)
GROUP BY ALL
