-- uses: message_outcomes
SELECT
    city AS pickup_city_id,
    count(DISTINCT ride_id) AS booked,
    count(DISTINCT ride_id) FILTER (driver_id IS NOT NULL) AS assigned,
    count(DISTINCT ride_id) FILTER (pickup_timestamp IS NOT NULL) AS picked_up,
    count(DISTINCT ride_id) FILTER (is_completed) AS completed,
    count(DISTINCT ride_id) FILTER (is_cancelled) AS cancelled
FROM (
    SELECT *, first_value(pickup_city_id) OVER (PARTITION BY ride_id ORDER BY arrival) AS city
    FROM message_outcomes
)
GROUP BY city
