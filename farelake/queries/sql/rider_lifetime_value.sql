-- uses: ride_outcomes
WITH riders AS (
    SELECT
        passenger_id,
        count(*) AS rides,
        count(*) FILTER (is_completed) AS completed_rides,
        min(booking_timestamp) AS first_booking,
        max(booking_timestamp) AS last_booking,
        ifnull(sum(earned), 0) AS spent
    FROM ride_outcomes
    WHERE passenger_id IS NOT NULL
    GROUP BY 1
)
SELECT
    * EXCLUDE (spent),
    spent::DOUBLE AS revenue,
    (10 * (row_number() OVER w - 1) // count(*) OVER () + 1)::INTEGER AS revenue_decile,
    100 * sum(spent) OVER w / nullif(sum(spent) OVER (), 0) AS cumulative_share_pct
FROM riders
WINDOW w AS (ORDER BY spent DESC, passenger_id)
