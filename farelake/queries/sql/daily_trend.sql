-- Quotients pass through a decimal so that an exact half is rounded up.
-- uses: period_rides
WITH days AS (
    SELECT
        day,
        count(ride_id) AS rides,
        count(*) FILTER (is_completed) AS completed_rides,
        count(*) FILTER (is_cancelled) AS cancelled_rides,
        ifnull(sum(earned), 0) AS takings,
        avg(earned) AS fare,
        avg(surge_multiplier) AS surge,
        avg(wait_minutes) AS wait
    FROM report_days LEFT JOIN period_rides ON booking_date = day
    GROUP BY day
), weeks AS (
    SELECT d.day, avg(w.takings) AS week_takings, avg(w.rides) AS week_rides
    FROM days d JOIN days w ON d.day - w.day BETWEEN 0 AND 6
    GROUP BY 1
)
SELECT
    day AS booking_date, dayname(day) AS day_name, isodow(day) > 5 AS is_weekend,
    rides, completed_rides, cancelled_rides,
    round(takings, 2)::DOUBLE AS revenue,
    round(fare::DECIMAL(28, 9), 2)::DOUBLE AS avg_fare,
    round(surge::DECIMAL(28, 9), 3)::DOUBLE AS avg_surge,
    round(wait::DECIMAL(28, 9), 1)::DOUBLE AS avg_wait_minutes,
    round((100 * cancelled_rides / nullif(rides, 0))::DECIMAL(28, 9), 2)::DOUBLE
        AS cancellation_rate_pct,
    round(week_takings::DECIMAL(28, 6), 2)::DOUBLE AS revenue_7d_avg,
    round(week_rides::DECIMAL(28, 6), 1)::DOUBLE AS rides_7d_avg
FROM days JOIN weeks USING (day)
ORDER BY day
