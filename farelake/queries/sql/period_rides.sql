-- Rides booked in the default reporting period.
-- uses: ride_outcomes, report_days
SELECT * FROM ride_outcomes WHERE booking_date IN (FROM report_days)
