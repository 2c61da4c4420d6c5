-- uses: named_rides
SELECT
    ifnull(payment_method_name, 'Unknown') AS payment_method,
    count(*) AS completed_rides,
    ifnull(sum(total_fare), 0) AS revenue,
    ifnull(sum(tip_amount), 0) AS tips,
    100 * ifnull(sum(total_fare), 0) / (SELECT nullif(sum(earned), 0) FROM named_rides)
        AS revenue_share_pct,
    100 * count(*) FILTER (tip_amount > 0) / count(*) AS tipped_pct,
    avg(tip_amount) FILTER (tip_amount > 0) AS avg_tip
FROM named_rides
WHERE is_completed
GROUP BY 1
