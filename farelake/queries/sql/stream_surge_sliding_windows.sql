-- uses: on_time_messages
WITH quotes AS (
    SELECT DISTINCT ride_id, booking_timestamp, pickup_city_id, surge_multiplier
    FROM on_time_messages
    WHERE pickup_city_id IS NOT NULL AND surge_multiplier IS NOT NULL
)
SELECT
    time_bucket(INTERVAL 15 MINUTES, booking_timestamp) - to_minutes(back) AS window_start,
    window_start + INTERVAL 60 MINUTES AS window_end,
    pickup_city_id,
    count(*) AS quotes,
    avg(surge_multiplier) AS avg_surge,
    max(surge_multiplier) AS max_surge,
    2 * count(*) FILTER (surge_multiplier > 2) > count(*) AS high_surge
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM quotes)
GROUP BY window_start, pickup_city_id
