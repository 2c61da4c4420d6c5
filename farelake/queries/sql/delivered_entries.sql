-- The objects of the reference files, with their id and name.
WITH objects AS (
    SELECT
        regexp_replace(file_name, '\.json$', '') AS source,
        unnest(json_extract(content, '$[*]')) AS doc
    FROM map_files
    WHERE json_valid(content)
), name_fields(source, field) AS (
    VALUES ('map_cities', 'city'), ('map_ride_statuses', 'ride_status'),
        ('map_payment_methods', 'payment_method'),
        ('map_cancellation_reasons', 'cancellation_reason'),
        ('map_vehicle_makes', 'vehicle_make'), ('map_vehicle_types', 'vehicle_type')
)
SELECT source, try_cast(doc ->> (field || '_id') AS BIGINT) AS id, doc ->> field AS name, doc
FROM objects
LEFT JOIN name_fields USING (source)
