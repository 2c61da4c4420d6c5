-- uses: period_rides
WITH stages(stage_order, stage, rides) AS (
    SELECT 1, 'Booked', count(*) FROM period_rides
    UNION ALL SELECT 2, 'Driver assigned', count(driver_id) FROM period_rides
    UNION ALL SELECT 3, 'Picked up', count(pickup_timestamp) FROM period_rides
    UNION ALL SELECT 4, 'Completed', count(*) FROM period_rides WHERE is_completed
)
SELECT
    *,
    round((100 * rides / (SELECT nullif(count(*), 0) FROM period_rides))::DECIMAL(28, 9), 1)::DOUBLE
        AS pct_of_booked
FROM stages
ORDER BY stage_order
