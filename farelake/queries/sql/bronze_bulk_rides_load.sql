-- uses: decoded_snapshots
SELECT ride.* FROM decoded_snapshots WHERE file_name IS NOT NULL
