-- uses: landed_rides, silver_obt, fact_rides, dim_driver, dim_passenger, dim_vehicle, dim_city
-- uses: dim_payment_method, dim_ride_status, dim_cancellation_reason
SELECT 'map_cities_bronze' AS table_name, 'bronze' AS layer, count(*) AS row_count FROM map_cities
UNION ALL SELECT 'map_ride_statuses_bronze', 'bronze', count(*) FROM map_ride_statuses
UNION ALL SELECT 'map_payment_methods_bronze', 'bronze', count(*) FROM map_payment_methods
UNION ALL SELECT 'map_cancellation_reasons_bronze', 'bronze', count(*) FROM map_cancellation_reasons
UNION ALL SELECT 'map_vehicle_makes_bronze', 'bronze', count(*) FROM map_vehicle_makes
UNION ALL SELECT 'map_vehicle_types_bronze', 'bronze', count(*) FROM map_vehicle_types
UNION ALL SELECT 'bulk_rides_bronze', 'bronze', count(*) FROM file_objects
UNION ALL SELECT 'rides_streaming_bronze', 'bronze', count(*) FROM ride_messages
UNION ALL SELECT 'rides_staging', 'bronze', count(*) FROM landed_rides
UNION ALL SELECT 'silver_obt', 'silver', count(*) FROM silver_obt
UNION ALL SELECT 'fact_rides', 'gold', count(*) FROM fact_rides
UNION ALL SELECT 'dim_driver', 'gold', count(*) FROM dim_driver
UNION ALL SELECT 'dim_passenger', 'gold', count(*) FROM dim_passenger
UNION ALL SELECT 'dim_vehicle', 'gold', count(*) FROM dim_vehicle
UNION ALL SELECT 'dim_date', 'gold', DATE '2027-12-31' - DATE '2024-01-01' + 1
UNION ALL SELECT 'dim_city', 'gold', count(*) FROM dim_city
UNION ALL SELECT 'dim_payment_method', 'gold', count(*) FROM dim_payment_method
UNION ALL SELECT 'dim_ride_status', 'gold', count(*) FROM dim_ride_status
UNION ALL SELECT 'dim_cancellation_reason', 'gold', count(*) FROM dim_cancellation_reason
