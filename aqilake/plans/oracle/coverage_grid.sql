-- Every location and day from 2025-12-10 to 2026-05-16 with has_data 0 or 1.
WITH cal AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2025-12-10', DATE '2026-05-17', INTERVAL 1 DAY) t(d))
SELECT l.id AS location_id, l.name, c.date,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM daily_aggregates d WHERE d.location_id = l.id AND d.date = c.date)
            THEN 1 ELSE 0 END AS INTEGER) AS has_data
FROM locations l, cal c
