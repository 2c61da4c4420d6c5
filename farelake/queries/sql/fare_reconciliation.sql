-- uses: ride_outcomes
SELECT
    ride_id,
    subtotal,
    (base_fare + distance_fare + time_fare) * surge_multiplier AS expected_subtotal,
    total_fare,
    subtotal + ifnull(tip_amount, 0) AS expected_total,
    (abs(subtotal - expected_subtotal) > 0.015) IS TRUE AS subtotal_mismatch,
    (abs(total_fare - expected_total) > 0.015) IS TRUE AS total_mismatch
FROM ride_outcomes
WHERE is_completed AND (subtotal_mismatch OR total_mismatch)
