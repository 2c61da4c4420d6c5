-- map_cancellation_reasons as the newest delivery has it.
-- uses: delivered_entries
SELECT id AS cancellation_reason_id, name AS cancellation_reason
FROM delivered_entries
WHERE source = 'map_cancellation_reasons'
