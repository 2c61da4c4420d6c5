-- uses: period_rides
SELECT
    driver_id,
    total::DOUBLE AS driver_total_revenue,
    row_number() OVER (ORDER BY total DESC NULLS LAST, driver_id NULLS FIRST) AS driver_revenue_rank
FROM (SELECT driver_id, sum(earned) AS total FROM period_rides GROUP BY 1)
