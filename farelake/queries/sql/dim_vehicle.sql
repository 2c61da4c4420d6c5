-- uses: vehicle_versions
SELECT
    vehicle_id,
    vehicle_type_id,
    (SELECT min(m.vehicle_type) FROM map_vehicle_types m
        WHERE m.vehicle_type_id = v.vehicle_type_id) AS vehicle_type,
    vehicle_make_id,
    (SELECT min(m.vehicle_make) FROM map_vehicle_makes m
        WHERE m.vehicle_make_id = v.vehicle_make_id) AS vehicle_make,
    vehicle_model, vehicle_color, license_plate, effective_ts, __START_AT, __END_AT
FROM vehicle_versions v
