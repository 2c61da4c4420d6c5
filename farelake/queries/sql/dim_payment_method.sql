SELECT payment_method_id::INTEGER AS payment_method_id, min(payment_method) AS payment_method_name
FROM map_payment_methods
WHERE payment_method_id IS NOT DISTINCT FROM try_cast(payment_method_id AS INTEGER)
GROUP BY 1
