-- uses: ride_outcomes
WITH rides AS (
    SELECT
        *,
        date_trunc('month', min(booking_date) OVER (PARTITION BY passenger_id))::DATE AS cohort
    FROM ride_outcomes
    WHERE is_completed AND passenger_id IS NOT NULL AND booking_date IS NOT NULL
), sizes AS (
    SELECT cohort, count(DISTINCT passenger_id) AS cohort_size FROM rides GROUP BY 1
)
SELECT
    cohort AS cohort_month,
    date_diff('month', cohort, booking_date)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT passenger_id) AS active_passengers,
    100 * active_passengers / cohort_size AS retention_pct,
    ifnull(sum(total_fare), 0) AS revenue
FROM rides JOIN sizes USING (cohort)
GROUP BY 1, 2, 3
