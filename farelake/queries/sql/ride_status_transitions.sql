-- uses: valid_events
WITH named AS (
    SELECT *, ifnull((
        SELECT lower(trim(min(ride_status), ' '))
        FROM map_ride_statuses m WHERE m.ride_status_id = e.ride_status_id
    ), 'unknown') AS to_status
    FROM valid_events e
), steps AS (
    SELECT *, lag(to_status) OVER w AS before, epoch(ingest_ts - lag(ingest_ts) OVER w) AS seconds
    FROM named
    WINDOW w AS (PARTITION BY ride_id ORDER BY ingest_seq)
)
SELECT
    ifnull(before, '(start)') AS from_status, to_status,
    count(*) AS transitions, count(DISTINCT ride_id) AS rides, avg(seconds) / 60 AS avg_minutes
FROM steps
WHERE before IS DISTINCT FROM to_status
GROUP BY ALL
