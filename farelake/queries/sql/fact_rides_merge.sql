-- uses: events_then_messages AS ride_events, fact_rides
SELECT * FROM fact_rides
