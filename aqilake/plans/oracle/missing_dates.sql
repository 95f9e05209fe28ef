-- Location-days of the range without a daily row.
WITH cal AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2025-12-10', DATE '2026-05-17', INTERVAL 1 DAY) t(d))
SELECT l.id AS location_id, l.name, c.date
FROM locations l, cal c
WHERE NOT EXISTS (SELECT 1 FROM daily_aggregates d WHERE d.location_id = l.id AND d.date = c.date)
