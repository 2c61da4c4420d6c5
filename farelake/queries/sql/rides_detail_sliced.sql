-- uses: winter_days AS report_days, period_detail
SELECT *
FROM period_detail
WHERE pickup_city IN ('Velmora', 'Ostrevane', 'São Verim', 'Unknown')
    AND payment_method_name IN ('Credit Card', 'Wallet', 'Business Account')
    AND vehicle_type IN ('Economy', 'Comfort', 'Unknown')
    AND time_of_day IN ('1 Morning peak (5-9)', '3 Evening peak (16-19)')
