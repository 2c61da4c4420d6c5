-- uses apart: fact_rides, fact_rides_merge
WITH arrived AS (FROM fact_rides_merge EXCEPT FROM fact_rides),
departed AS (FROM fact_rides EXCEPT FROM fact_rides_merge)
SELECT if(ride_id IN (SELECT ride_id FROM departed), 'update_postimage', 'insert') AS change_type, *
FROM arrived
UNION ALL
SELECT 'update_preimage', * FROM departed
