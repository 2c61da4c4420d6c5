-- uses: ride_outcomes, dim_driver
WITH earnings AS (
    SELECT pickup_city_id, driver_id, count(*) AS completed_rides, sum(earned) AS total
    FROM ride_outcomes
    WHERE earned IS NOT NULL AND pickup_city_id IS NOT NULL AND driver_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    pickup_city_id,
    (row_number() OVER (PARTITION BY pickup_city_id ORDER BY total DESC, driver_id))::INTEGER
        AS city_rank,
    driver_id, driver_name, driver_rating AS driver_rating_current, completed_rides,
    total::DOUBLE AS revenue,
    100 * total / nullif(sum(total) OVER (PARTITION BY pickup_city_id), 0) AS city_share_pct
FROM earnings LEFT JOIN (FROM dim_driver WHERE __END_AT IS NULL) USING (driver_id)
QUALIFY city_rank <= 10
