-- map_payment_methods as the newest delivery has it.
-- uses: delivered_entries
SELECT id AS payment_method_id, name AS payment_method
FROM delivered_entries
WHERE source = 'map_payment_methods'
