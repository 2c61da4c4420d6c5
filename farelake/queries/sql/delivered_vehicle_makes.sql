-- map_vehicle_makes as the newest delivery has it.
-- uses: delivered_entries
SELECT id AS vehicle_make_id, name AS vehicle_make
FROM delivered_entries
WHERE source = 'map_vehicle_makes'
