-- uses: named_rides, report_days
WITH rides AS (
    SELECT ifnull(pickup_city_name, 'Unknown') AS pickup_city, booking_date AS day, ride_id, earned
    FROM named_rides
    WHERE booking_date IN (FROM report_days)
), weeks AS (
    SELECT
        pickup_city,
        date_trunc('week', day)::DATE AS week_start_date,
        count(ride_id) AS rides,
        ifnull(sum(earned), 0) AS total
    FROM (FROM (SELECT DISTINCT pickup_city FROM rides), report_days)
    LEFT JOIN rides USING (pickup_city, day)
    GROUP BY ALL
)
SELECT
    pickup_city, week_start_date, rides,
    total::DOUBLE AS revenue,
    (lag(total) OVER w)::DOUBLE AS previous_revenue,
    100 * (total - lag(total) OVER w) / nullif(lag(total) OVER w, 0) AS growth_pct,
    (sum(total) OVER w)::DOUBLE AS cumulative_revenue
FROM weeks
WINDOW w AS (PARTITION BY pickup_city ORDER BY week_start_date)
