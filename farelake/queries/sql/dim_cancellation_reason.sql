SELECT
    cancellation_reason_id::INTEGER AS cancellation_reason_id,
    min(cancellation_reason) AS cancellation_reason_name
FROM map_cancellation_reasons
WHERE cancellation_reason_id IS NOT DISTINCT FROM try_cast(cancellation_reason_id AS INTEGER)
GROUP BY 1
