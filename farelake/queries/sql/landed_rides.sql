-- The staged rows of a whole run. Statements used after this one read the landed files and the
-- messages in place of the event log and the maps in force.
-- uses: staged_snapshots AS ride_events, delivered_cities AS map_cities
-- uses: delivered_ride_statuses AS map_ride_statuses
-- uses: delivered_payment_methods AS map_payment_methods
-- uses: delivered_cancellation_reasons AS map_cancellation_reasons
-- uses: delivered_vehicle_makes AS map_vehicle_makes, delivered_vehicle_types AS map_vehicle_types
SELECT * FROM ride_events
