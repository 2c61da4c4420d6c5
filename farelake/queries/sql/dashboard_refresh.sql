-- uses: rides_detail, daily_trend, ride_funnel, pickup_hotspots, rider_cohorts
SELECT dataset, row_count, ifnull(rides, 0)::BIGINT AS rides
FROM (
    SELECT 'rides_detail' AS dataset, count(*) AS row_count, count(*) AS rides FROM rides_detail
    UNION ALL SELECT 'daily_trend', count(*), sum(rides) FROM daily_trend
    UNION ALL SELECT 'ride_funnel', count(*), sum(rides) FILTER (stage = 'Booked') FROM ride_funnel
    UNION ALL SELECT 'pickup_hotspots', count(*), sum(rides) FROM pickup_hotspots
    UNION ALL SELECT 'rider_cohorts', count(*), sum(rides) FROM rider_cohorts
)
