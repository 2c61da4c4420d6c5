-- Events that pass both drop rules.
-- uses: logged_events
SELECT * FROM logged_events WHERE ride_id IS NOT NULL AND coalesce(total_fare, 0) >= 0
