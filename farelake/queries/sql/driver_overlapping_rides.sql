-- uses: trips
SELECT
    a.driver_id,
    a.ride_id AS first_ride_id,
    b.ride_id AS second_ride_id,
    (least(a.ended, b.ended) - greatest(a.began, b.began)) / 1e6 AS overlap_seconds,
    a.vehicle_id = b.vehicle_id AS same_vehicle
FROM trips a
JOIN trips b ON a.driver_id = b.driver_id AND a.ride_id < b.ride_id
    AND a.began < b.ended AND b.began < a.ended
