-- uses: valid_events
WITH tied AS (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (ingest_seq, ingest_ts))) AS state
    FROM valid_events
    QUALIFY event_ts IS NOT DISTINCT FROM max(event_ts) OVER (PARTITION BY ride_id)
)
SELECT
    ride_id,
    event_ts AS ride_event_ts,
    count(*) AS tied_events,
    count(DISTINCT state) AS distinct_states,
    count(DISTINCT ride_status_id) AS distinct_statuses,
    max(ingest_seq) AS winning_ingest_seq,
    last(ride_status_id ORDER BY ingest_seq) AS winning_status_id
FROM tied
GROUP BY ALL
HAVING distinct_states > 1
