-- The ride fields of every message and every object of a history file. Ill-typed values are null.
-- uses: message_objects, file_objects
WITH objects AS (
    SELECT
        *,
        [{name: k, kind: json_type(doc -> k), text: doc ->> k} FOR k IN json_keys(doc)] AS fields
    FROM (FROM message_objects UNION ALL BY NAME FROM file_objects)
), by_type AS (
    SELECT
        *,
        map_from_entries([
            (f.name, f.text) FOR f IN fields IF f.kind NOT IN ('BOOLEAN', 'ARRAY', 'OBJECT')
        ]) AS texts,
        map_from_entries([
            (f.name, try_cast(f.text AS INTEGER)) FOR f IN fields IF f.kind IN ('BIGINT', 'UBIGINT')
        ]) AS ints,
        map_from_entries([
            (f.name, f.text::DOUBLE) FOR f IN fields IF f.kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        ]) AS doubles,
        map_from_entries([
            (f.name, make_timestamp(epoch_us(try_cast(
                if(regexp_matches(f.text, '(Z|[+-]\d\d:\d\d)$'), f.text, f.text || 'Z')
                AS TIMESTAMPTZ
            ))))
            FOR f IN fields IF regexp_matches(f.text, '^\d{4}-\d\d-\d\dT')
        ]) AS times
    FROM objects
)
SELECT
    file_name, file_position, msg_key, msg_value, topic, msg_partition, msg_offset, msg_timestamp,
    doc IS NOT NULL AS well_formed,
    struct_pack(*COLUMNS(r.*)) AS ride
FROM by_type, LATERAL (SELECT
    texts['ride_id'] AS ride_id,
    texts['confirmation_number'] AS confirmation_number,
    texts['passenger_id'] AS passenger_id,
    texts['driver_id'] AS driver_id,
    texts['vehicle_id'] AS vehicle_id,
    texts['pickup_location_id'] AS pickup_location_id,
    texts['dropoff_location_id'] AS dropoff_location_id,
    ints['vehicle_type_id'] AS vehicle_type_id,
    ints['vehicle_make_id'] AS vehicle_make_id,
    ints['payment_method_id'] AS payment_method_id,
    ints['ride_status_id'] AS ride_status_id,
    ints['pickup_city_id'] AS pickup_city_id,
    ints['dropoff_city_id'] AS dropoff_city_id,
    ints['cancellation_reason_id'] AS cancellation_reason_id,
    texts['passenger_name'] AS passenger_name,
    texts['passenger_email'] AS passenger_email,
    texts['passenger_phone'] AS passenger_phone,
    texts['driver_name'] AS driver_name,
    doubles['driver_rating'] AS driver_rating,
    texts['driver_phone'] AS driver_phone,
    texts['driver_license'] AS driver_license,
    texts['vehicle_model'] AS vehicle_model,
    texts['vehicle_color'] AS vehicle_color,
    texts['license_plate'] AS license_plate,
    texts['pickup_address'] AS pickup_address,
    doubles['pickup_latitude'] AS pickup_latitude,
    doubles['pickup_longitude'] AS pickup_longitude,
    texts['dropoff_address'] AS dropoff_address,
    doubles['dropoff_latitude'] AS dropoff_latitude,
    doubles['dropoff_longitude'] AS dropoff_longitude,
    doubles['distance_miles'] AS distance_miles,
    ints['duration_minutes'] AS duration_minutes,
    times['booking_timestamp'] AS booking_timestamp,
    times['pickup_timestamp'] AS pickup_timestamp,
    times['dropoff_timestamp'] AS dropoff_timestamp,
    doubles['base_fare'] AS base_fare,
    doubles['distance_fare'] AS distance_fare,
    doubles['time_fare'] AS time_fare,
    doubles['surge_multiplier'] AS surge_multiplier,
    doubles['subtotal'] AS subtotal,
    doubles['tip_amount'] AS tip_amount,
    doubles['total_fare'] AS total_fare,
    doubles['rating'] AS rating
) r
