SELECT ride_status_id::INTEGER AS ride_status_id, min(ride_status) AS ride_status_name
FROM map_ride_statuses
WHERE ride_status_id IS NOT DISTINCT FROM try_cast(ride_status_id AS INTEGER)
GROUP BY 1
