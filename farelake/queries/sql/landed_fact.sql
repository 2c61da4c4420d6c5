-- The fact after a whole run.
-- uses: landed_rides, fact_rides
SELECT * FROM fact_rides
