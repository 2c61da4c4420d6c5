-- uses: valid_events, ride_outcomes
WITH known AS (
    SELECT booking_timestamp::DATE AS booking_date, total_fare, ride_status_id
    FROM valid_events
    WHERE ingest_ts < '2025-04-01'
    QUALIFY row_number() OVER (
        PARTITION BY ride_id ORDER BY event_ts DESC NULLS LAST, ingest_seq DESC
    ) = 1
), both_states AS (
    SELECT booking_date, false AS is_now, total_fare::DECIMAL(28, 8) * (
        SELECT lower(trim(min(ride_status), ' ')) IN ('completed', 'complete', 'finished')
        FROM map_ride_statuses m
        WHERE m.ride_status_id = known.ride_status_id
    )::INTEGER AS earned
    FROM known
    UNION ALL
    SELECT booking_date, true, earned FROM ride_outcomes
)
SELECT
    booking_date,
    count(*) FILTER (NOT is_now) AS reported_rides,
    count(*) FILTER (is_now) AS rides,
    ifnull(sum(earned) FILTER (NOT is_now), 0)::DOUBLE AS reported_revenue,
    ifnull(sum(earned) FILTER (is_now), 0)::DOUBLE AS revenue,
    ifnull(sum(if(is_now, earned, -earned)), 0)::DOUBLE AS revenue_change
FROM both_states
WHERE booking_date <= '2025-03-31'
GROUP BY booking_date
HAVING reported_rides != rides OR revenue_change != 0
