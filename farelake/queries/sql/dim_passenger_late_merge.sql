-- uses: all_snapshots AS ride_events, dim_passenger
SELECT * FROM dim_passenger
