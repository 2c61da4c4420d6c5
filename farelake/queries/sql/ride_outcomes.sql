-- Rides with their status, its two flags, and the exact fare if they were completed.
-- uses: latest_rides
SELECT
    *,
    lower(trim(ride_status_name, ' ')) IN ('completed', 'complete', 'finished') AS is_completed,
    lower(trim(ride_status_name, ' ')) IN ('cancelled', 'canceled') AS is_cancelled,
    CASE WHEN is_completed THEN total_fare::DECIMAL(28, 8) END AS earned
FROM latest_rides
LEFT JOIN (
    SELECT ride_status_id AS status_id, min(ride_status) AS ride_status_name
    FROM map_ride_statuses
    GROUP BY 1
) ON status_id = ride_status_id
