-- uses: message_outcomes
SELECT
    ride_id,
    min(msg_timestamp) AS first_seen,
    max(msg_timestamp) AS last_seen,
    count(*) AS messages,
    last(ride_status_id ORDER BY arrival) AS ride_status_id,
    last(driver_id ORDER BY arrival) AS driver_id
FROM message_outcomes
GROUP BY ride_id
HAVING NOT bool_or(is_completed OR is_cancelled)
    AND last_seen < (SELECT max(msg_timestamp) FROM message_objects) - INTERVAL 2 HOURS
