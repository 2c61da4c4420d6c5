-- uses: ride_outcomes
SELECT
    booking_date, pickup_city_id, count(*) AS rides, sum(earned)::DOUBLE AS revenue,
    min(booking_timestamp) AS first_booking, max(booking_timestamp) AS last_booking
FROM ride_outcomes
GROUP BY ALL
