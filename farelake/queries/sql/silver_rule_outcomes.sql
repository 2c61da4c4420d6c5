-- uses: quality_rule_metrics
SELECT
    rule_name, layer, action,
    sum(checked)::BIGINT AS checked,
    sum(passed)::BIGINT AS passed,
    sum(failed)::BIGINT AS failed,
    sum(unknown_count)::BIGINT AS unknown_count,
    100 * sum(failed) / nullif(sum(checked), 0) AS failed_pct
FROM (
    FROM quality_rule_metrics
    UNION ALL BY NAME
    SELECT *, 0 AS checked, 0 AS passed, 0 AS failed, 0 AS unknown_count
    FROM (VALUES
        ('ride_id_not_null', 'bronze', 'drop'),
        ('total_fare_not_negative', 'bronze', 'drop'),
        ('pickup_not_before_booking', 'silver', 'warn'),
        ('map_keys_known', 'silver', 'warn')
    ) rules(rule_name, layer, action)
)
GROUP BY rule_name, layer, action
