-- The number under way is highest at some trip's start, or at midnight.
-- uses: trips
WITH days AS (
    SELECT
        pickup_city_id, pickup_timestamp, dropoff_timestamp,
        unnest(range(date_trunc('day', pickup_timestamp), dropoff_timestamp, INTERVAL 1 DAY)) AS day
    FROM trips
    WHERE pickup_city_id IS NOT NULL
), levels AS (
    SELECT
        pickup_city_id, day, instant,
        count(*) AS trips,
        count(*) FILTER (pickup_timestamp <= instant AND instant < dropoff_timestamp) AS level
    FROM (SELECT DISTINCT pickup_city_id, day, greatest(pickup_timestamp, day) AS instant FROM days)
    JOIN days USING (pickup_city_id, day)
    GROUP BY ALL
)
SELECT pickup_city_id, day::DATE AS service_date, trips, level AS peak_trips, instant AS peak_at
FROM levels
QUALIFY row_number() OVER (PARTITION BY pickup_city_id, day ORDER BY level DESC, instant) = 1
