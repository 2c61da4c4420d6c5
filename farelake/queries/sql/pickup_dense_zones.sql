-- uses: latest_rides
WITH RECURSIVE cells AS (
    SELECT
        floor(200 * pickup_latitude)::INTEGER AS y,
        floor(200 * pickup_longitude)::INTEGER AS x,
        count(*) AS n
    FROM latest_rides
    WHERE abs(pickup_latitude) <= 90 AND abs(pickup_longitude) <= 180
    GROUP BY ALL
    HAVING n >= 5
), reachable(lat_cell, lon_cell, rides, y, x, n) AS (
    SELECT y, x, n, y, x, n FROM cells
    UNION
    SELECT lat_cell, lon_cell, rides, c.y, c.x, c.n
    FROM reachable r
    JOIN cells c ON c.y BETWEEN r.y - 1 AND r.y + 1 AND c.x BETWEEN r.x - 1 AND r.x + 1
)
SELECT
    lat_cell, lon_cell, rides,
    first(y ORDER BY y, x) AS zone_lat_cell,
    first(x ORDER BY y, x) AS zone_lon_cell,
    count(*) AS zone_cells,
    sum(n)::BIGINT AS zone_rides
FROM reachable
GROUP BY ALL
