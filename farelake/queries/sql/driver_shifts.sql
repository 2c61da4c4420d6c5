-- uses: trips
WITH compared AS (
    SELECT *, max(ended) OVER (
        PARTITION BY driver_id ORDER BY began, ride_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS busy_until
    FROM trips
    WHERE driver_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (began - busy_until > 7.2e9) OVER (
        PARTITION BY driver_id ORDER BY began
    ) AS shift
    FROM compared
)
SELECT
    driver_id,
    min(pickup_timestamp) AS shift_start,
    max(dropoff_timestamp) AS shift_end,
    count(*) AS trips,
    ifnull(sum(total_fare), 0) AS fares,
    sum(greatest(ended - greatest(began, busy_until), 0)) / 6e7 AS busy_minutes,
    busy_minutes * 6e7 / (max(ended) - min(began)) AS utilization
FROM numbered
GROUP BY driver_id, shift
