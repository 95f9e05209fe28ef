-- Per-location mean of real rows before 2026-05-01, applied to real rows from that date.
WITH r AS (SELECT location_id, date, max_aqi, mean_aqi, min_aqi FROM daily_aggregates WHERE NOT coalesce(is_interpolated, false)),
m AS (SELECT location_id, avg(max_aqi) AS mu FROM r WHERE date < DATE '2026-05-01' AND max_aqi IS NOT NULL GROUP BY 1)
SELECT r.location_id, r.date, m.mu AS prediction FROM r LEFT JOIN m USING (location_id)
WHERE r.date >= DATE '2026-05-01'
