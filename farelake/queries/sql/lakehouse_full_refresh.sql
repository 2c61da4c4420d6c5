-- uses: delivered_cities AS map_cities, delivered_ride_statuses AS map_ride_statuses
-- uses: delivered_payment_methods AS map_payment_methods
-- uses: delivered_cancellation_reasons AS map_cancellation_reasons
-- uses: delivered_vehicle_makes AS map_vehicle_makes, delivered_vehicle_types AS map_vehicle_types
-- uses: fact_rides
SELECT * FROM fact_rides
