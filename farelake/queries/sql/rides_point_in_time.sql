-- uses: latest_rides, dim_driver, dim_passenger, vehicle_versions
SELECT
    ride_id, booking_timestamp, r.driver_id, r.passenger_id, r.vehicle_id,
    d.__START_AT AS driver_since,
    if(d.driver_id IS NULL, NULL, d.__END_AT IS NULL) AS driver_is_current,
    d.driver_name, d.driver_phone, d.driver_license,
    p.__START_AT AS passenger_since,
    if(p.passenger_id IS NULL, NULL, p.__END_AT IS NULL) AS passenger_is_current,
    p.passenger_name, p.passenger_email, p.passenger_phone,
    v.__START_AT AS vehicle_since,
    if(v.vehicle_id IS NULL, NULL, v.__END_AT IS NULL) AS vehicle_is_current,
    v.vehicle_color, v.license_plate
FROM latest_rides r
LEFT JOIN dim_driver d ON d.driver_id = r.driver_id
    AND d.__START_AT <= booking_timestamp AND booking_timestamp < ifnull(d.__END_AT, 'infinity')
LEFT JOIN dim_passenger p ON p.passenger_id = r.passenger_id
    AND p.__START_AT <= booking_timestamp AND booking_timestamp < ifnull(p.__END_AT, 'infinity')
LEFT JOIN vehicle_versions v ON v.vehicle_id = r.vehicle_id
    AND v.__START_AT <= booking_timestamp AND booking_timestamp < ifnull(v.__END_AT, 'infinity')
