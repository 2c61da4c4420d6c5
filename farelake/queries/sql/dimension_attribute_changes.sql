-- uses: dim_driver, dim_passenger, vehicle_versions
WITH attributes(dimension, entity_id, changed_at, attribute, new_value) AS (
    SELECT
        'driver', driver_id, __START_AT,
        unnest(['driver_name', 'driver_phone', 'driver_license']),
        unnest([driver_name, driver_phone, driver_license])
    FROM dim_driver
    UNION ALL
    SELECT
        'passenger', passenger_id, __START_AT,
        unnest(['passenger_name', 'passenger_email', 'passenger_phone']),
        unnest([passenger_name, passenger_email, passenger_phone])
    FROM dim_passenger
    UNION ALL
    SELECT
        'vehicle', vehicle_id, __START_AT,
        unnest(['vehicle_type_id', 'vehicle_make_id', 'vehicle_model', 'vehicle_color',
            'license_plate']),
        unnest([vehicle_type_id::TEXT, vehicle_make_id::TEXT, vehicle_model, vehicle_color,
            license_plate])
    FROM vehicle_versions
)
SELECT dimension, entity_id, changed_at, attribute, lag(new_value) OVER w AS old_value, new_value
FROM attributes
WINDOW w AS (PARTITION BY dimension, entity_id, attribute ORDER BY changed_at)
QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value
