-- map_cities as the newest delivery has it.
-- uses: delivered_entries
SELECT id AS city_id, name AS city
FROM delivered_entries
WHERE source = 'map_cities'
