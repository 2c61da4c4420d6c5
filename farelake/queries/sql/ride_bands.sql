-- The dashboard's band labels with their limits. A ride gets the first that fits, else the last.
-- uses: latest_rides
WITH hours(label, low, high) AS (
    VALUES ('1 Morning peak (5-9)', 5, 9), ('2 Midday (10-15)', 10, 15),
        ('3 Evening peak (16-19)', 16, 19), ('4 Night (20-23)', 20, 23)
), distances(label, below) AS (
    VALUES ('1 Under 2 mi', 2), ('2 2-5 mi', 5), ('3 5-10 mi', 10), ('4 10-20 mi', 20)
), surges(label, up_to) AS (
    VALUES ('1 No surge', 1), ('2 Low (1.0-1.5x)', 1.5), ('3 Medium (1.5-2.0x)', 2)
)
SELECT
    ride_id,
    coalesce((SELECT min(label) FROM hours WHERE booking_hour BETWEEN low AND high),
        '5 Late night (0-4)') AS time_of_day,
    coalesce((SELECT min(label) FROM distances WHERE distance_miles < below),
        '5 20+ mi') AS distance_band,
    coalesce((SELECT min(label) FROM surges WHERE surge_multiplier <= up_to),
        '4 High (2.0x+)') AS surge_band
FROM latest_rides
