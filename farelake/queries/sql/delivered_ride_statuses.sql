-- map_ride_statuses as the newest delivery has it.
-- uses: delivered_entries
SELECT id AS ride_status_id, name AS ride_status
FROM delivered_entries
WHERE source = 'map_ride_statuses'
