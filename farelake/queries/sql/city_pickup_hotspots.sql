-- uses: latest_rides
WITH located AS (
    SELECT
        *,
        pickup_longitude - min(pickup_longitude) OVER city AS east,
        pickup_latitude - min(pickup_latitude) OVER city AS north
    FROM latest_rides
    WHERE pickup_city_id + pickup_latitude + pickup_longitude IS NOT NULL
    WINDOW city AS (PARTITION BY pickup_city_id)
), cells AS (
    SELECT
        *,
        nullif(max(east) OVER city, 0) AS width,
        nullif(max(north) OVER city, 0) AS height,
        if(east = width, 14, floor(14 * east / width))::BIGINT + 1 AS lon_bin,
        -if(north = height, 10, floor(10 * north / height))::BIGINT - 1 AS lat_bin,
        count(*) OVER city AS city_rides
    FROM located
    WINDOW city AS (PARTITION BY pickup_city_id)
)
SELECT
    pickup_city_id, lon_bin, lat_bin, count(*) AS rides,
    100 * count(*) / max(city_rides) AS pct_of_city,
    avg(surge_multiplier) AS avg_surge
FROM cells
WHERE lon_bin + lat_bin IS NOT NULL
GROUP BY ALL
HAVING rides >= 5
