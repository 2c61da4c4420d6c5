-- uses: valid_events
WITH arrivals AS (
    SELECT
        ingest_ts::DATE AS ingest_date,
        (epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6 AS delay,
        EXISTS (
            FROM valid_events earlier
            WHERE earlier.ride_id = e.ride_id
                AND earlier.ingest_seq < e.ingest_seq
                AND earlier.event_ts > e.event_ts
        ) AS overtaken
    FROM valid_events e
)
SELECT
    ingest_date,
    count(*) AS event_count,
    count(*) FILTER (delay IS NULL) AS untimed,
    count(*) FILTER (delay < 0) AS ahead,
    count(*) FILTER (delay >= 0 AND delay <= 300) AS within_5_minutes,
    count(*) FILTER (delay > 300 AND delay <= 3600) AS within_1_hour,
    count(*) FILTER (delay > 3600 AND delay <= 86400) AS within_1_day,
    count(*) FILTER (delay > 86400) AS over_1_day,
    count(*) FILTER (overtaken) AS out_of_order
FROM arrivals
GROUP BY ingest_date
