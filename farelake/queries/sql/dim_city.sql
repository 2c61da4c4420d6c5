SELECT city_id::INTEGER AS city_id, min(city) AS city_name
FROM map_cities
WHERE city_id IS NOT DISTINCT FROM try_cast(city_id AS INTEGER)
GROUP BY 1
