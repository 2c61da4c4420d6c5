-- uses apart: landed_fact
-- uses: messages_with_repairs AS ride_messages, landed_rides, fact_rides
WITH compared AS (
    SELECT
        msg_partition, msg_offset, repair_id, ride_id,
        (SELECT count(*) FROM landed_rides e WHERE e.ride_id = c.ride_id) AS staged_events,
        list_sort([
            name FOR name IN json_keys(to_json(later))
            IF (to_json(later) ->> name) IS DISTINCT FROM (to_json(earlier) ->> name)
        ]) AS differing,
        earlier.ride_id IS NULL AS is_new,
        earlier.total_fare AS old_total_fare, later.total_fare AS new_total_fare
    FROM chosen_repairs c
    JOIN fact_rides later USING (ride_id)
    LEFT JOIN landed_fact earlier USING (ride_id)
)
SELECT
    msg_partition, msg_offset, reason,
    CASE WHEN repair_id IS NOT NULL THEN 'replayed' WHEN tried THEN 'still_rejected'
        ELSE 'no_repair' END AS outcome,
    repair_id, ride_id, staged_events,
    CASE WHEN is_new THEN 'insert' WHEN len(differing) > 0 THEN 'update' WHEN NOT is_new THEN 'none'
        END AS fact_change,
    CASE WHEN fact_change = 'update' THEN array_to_string(differing, ',') END AS changed_columns,
    old_total_fare, new_total_fare
FROM stream_dead_letters
LEFT JOIN compared USING (msg_partition, msg_offset)
LEFT JOIN (SELECT DISTINCT msg_partition, msg_offset, true AS tried FROM repaired_messages)
    USING (msg_partition, msg_offset)
