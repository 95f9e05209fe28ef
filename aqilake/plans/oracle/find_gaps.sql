-- Runs of missing days between consecutive real rows.
WITH r AS (
  SELECT location_id, date, lead(date) OVER (PARTITION BY location_id ORDER BY date) AS nxt
  FROM daily_aggregates WHERE NOT coalesce(is_interpolated, false))
SELECT location_id, CAST(date + 1 AS DATE) AS gap_start, CAST(nxt - 1 AS DATE) AS gap_end,
       CAST(nxt - date - 1 AS INTEGER) AS gap_days, (nxt - date - 1) <= 7 AS fillable
FROM r WHERE nxt IS NOT NULL AND nxt - date - 1 >= 1
