-- uses: events_then_messages AS ride_events, stream_daily_revenue
SELECT * FROM stream_daily_revenue
