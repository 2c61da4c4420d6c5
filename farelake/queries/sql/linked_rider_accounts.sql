-- uses: valid_events
WITH RECURSIVE contacts AS (
    SELECT DISTINCT passenger_id, unnest([
        'email ' || nullif(translate(
            trim(passenger_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ), ''),
        'phone ' || nullif(trim(passenger_phone, ' '), '')
    ]) AS contact
    FROM valid_events
    WHERE passenger_id IS NOT NULL
), reachable(passenger_id, other) AS (
    SELECT passenger_id, passenger_id FROM contacts
    UNION
    SELECT r.passenger_id, b.passenger_id
    FROM reachable r
    JOIN contacts a ON a.passenger_id = r.other
    JOIN contacts b ON b.contact = a.contact
)
SELECT passenger_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY 1
