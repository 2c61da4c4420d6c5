-- uses: dim_vehicle, report_days
WITH months AS (
    SELECT DISTINCT date_trunc('month', day) AS month_start, last_day(day) AS month_end
    FROM report_days
), versions AS (
    SELECT *, min(__START_AT) OVER (PARTITION BY vehicle_id) AS first_seen FROM dim_vehicle
)
SELECT
    month_end,
    ifnull(vehicle_type, 'Unknown') AS vehicle_type,
    ifnull(vehicle_make, 'Unknown') AS vehicle_make,
    count(*) AS vehicles,
    count(*) FILTER (first_seen >= month_start) AS new_vehicles,
    count(*) FILTER (first_seen < month_start AND __START_AT >= month_start) AS changed_vehicles
FROM months
JOIN versions ON __START_AT < month_end + 1 AND ifnull(__END_AT, 'infinity') >= month_end + 1
GROUP BY ALL
