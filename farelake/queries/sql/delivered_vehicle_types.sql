-- map_vehicle_types as the newest delivery has it.
-- uses: delivered_entries
SELECT id AS vehicle_type_id, name AS vehicle_type
FROM delivered_entries
WHERE source = 'map_vehicle_types'
