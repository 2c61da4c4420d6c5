-- The default days of the sliced ride detail.
SELECT unnest(generate_series(DATE '2024-12-01', DATE '2025-03-31', INTERVAL 1 DAY))::DATE AS day
