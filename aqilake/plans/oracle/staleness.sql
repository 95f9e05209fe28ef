-- Age in hours of the newest real date at 2026-06-14 and whether it exceeds 48.
WITH m AS (SELECT max(date) AS newest_date FROM daily_aggregates WHERE NOT coalesce(is_interpolated, false))
SELECT newest_date, CAST((DATE '2026-06-14' - newest_date) * 24 AS INTEGER) AS age_hours,
       coalesce((DATE '2026-06-14' - newest_date) * 24 > 48, false) AS is_stale
FROM m
