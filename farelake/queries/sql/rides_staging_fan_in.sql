-- uses: decoded_snapshots
SELECT ride.* FROM decoded_snapshots
