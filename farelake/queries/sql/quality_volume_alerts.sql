-- uses: latest_rides, report_days
WITH counted AS (
    SELECT pickup_city_id AS city, booking_date AS day, count(*) AS rides
    FROM latest_rides
    WHERE city IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT NULL, booking_date, count(*) FROM latest_rides GROUP BY booking_date
), dense AS (
    SELECT d.city, d.day, ifnull(rides, 0) AS rides
    FROM (SELECT DISTINCT city, unnest((SELECT list(day) FROM report_days)) AS day FROM counted) d
    LEFT JOIN counted c ON c.city IS NOT DISTINCT FROM d.city AND c.day = d.day
), compared AS (
    SELECT d.city, d.day, d.rides, median(earlier.rides)::DOUBLE AS usual_rides
    FROM dense d
    JOIN dense earlier
        ON earlier.city IS NOT DISTINCT FROM d.city AND d.day - earlier.day IN (7, 14, 21, 28)
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT
    city AS pickup_city_id, day AS booking_date, rides, usual_rides,
    if(rides > usual_rides, 'spike', 'drop') AS alert
FROM compared
WHERE 2 * abs(rides - usual_rides) > usual_rides
    AND (rides - usual_rides) ** 2 > 9 * greatest(rides, usual_rides)
