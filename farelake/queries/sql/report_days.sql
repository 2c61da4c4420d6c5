-- The days of the default reporting period.
SELECT unnest(generate_series(DATE '2024-11-01', DATE '2025-04-30', INTERVAL 1 DAY))::DATE AS day
