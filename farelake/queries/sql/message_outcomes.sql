-- Valid messages with the flags of their status.
-- uses: valid_messages
SELECT
    m.*,
    coalesce(status IN ('completed', 'complete', 'finished'), false) AS is_completed,
    coalesce(status IN ('cancelled', 'canceled'), false) AS is_cancelled
FROM valid_messages m
LEFT JOIN (
    SELECT ride_status_id AS id, lower(trim(min(ride_status), ' ')) AS status
    FROM map_ride_statuses
    GROUP BY 1
) ON id = ride_status_id
