-- uses: period_rides
WITH bands(ride_band, fewest) AS (
    VALUES ('1 ride', 1), ('2-4 rides', 2), ('5-9 rides', 5), ('10-24 rides', 10), ('25+ rides', 25)
), riders AS (
    SELECT count(*) AS taken, sum(earned) AS spent FROM period_rides GROUP BY passenger_id
)
SELECT
    ride_band,
    count(*) AS passengers,
    sum(taken)::BIGINT AS rides,
    round(sum(spent), 2)::DOUBLE AS revenue,
    round(
        (100 * sum(spent) / (SELECT nullif(sum(spent), 0) FROM riders))::DECIMAL(28, 9), 2
    )::DOUBLE AS revenue_share_pct,
    round(avg(spent)::DECIMAL(28, 9), 2)::DOUBLE AS avg_revenue_per_passenger
FROM riders ASOF JOIN bands ON taken >= fewest
GROUP BY ride_band, fewest
ORDER BY fewest
