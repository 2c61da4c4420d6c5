-- uses: period_rides
WITH located AS (
    SELECT
        *,
        pickup_longitude - min(pickup_longitude) OVER () AS east,
        pickup_latitude - min(pickup_latitude) OVER () AS north
    FROM period_rides
    WHERE pickup_latitude + pickup_longitude IS NOT NULL
), cells AS (
    SELECT
        *,
        nullif(max(east) OVER (), 0) AS width,
        nullif(max(north) OVER (), 0) AS height,
        if(east = width, 14, floor(14 * east / width))::BIGINT + 1 AS lon_bin,
        -if(north = height, 10, floor(10 * north / height))::BIGINT - 1 AS lat_bin
    FROM located
)
SELECT
    lon_bin, lat_bin, count(*) AS rides,
    round(sum(earned), 2)::DOUBLE AS revenue,
    round(avg(surge_multiplier)::DECIMAL(28, 9), 2)::DOUBLE AS avg_surge,
    round(avg(wait_minutes)::DECIMAL(28, 9), 1)::DOUBLE AS avg_wait_minutes
FROM cells
WHERE lon_bin + lat_bin IS NOT NULL
GROUP BY ALL
HAVING rides >= 5
ORDER BY rides DESC, lon_bin, lat_bin
