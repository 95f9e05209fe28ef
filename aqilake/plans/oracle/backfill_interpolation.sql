-- Estimates of gaps of 1 to 7 days whose (location, date) has no stored row.
WITH r AS (
  SELECT location_id, date, max_aqi, mean_aqi, min_aqi,
         lead(date) OVER w AS b_date, lead(max_aqi) OVER w AS b_max,
         lead(mean_aqi) OVER w AS b_mean, lead(min_aqi) OVER w AS b_min
  FROM daily_aggregates WHERE NOT coalesce(is_interpolated, false)
  WINDOW w AS (PARTITION BY location_id ORDER BY date)),
g AS (SELECT *, CAST(b_date - date - 1 AS INTEGER) AS gap FROM r
      WHERE b_date IS NOT NULL AND b_date - date - 1 BETWEEN 1 AND 7),
k AS (SELECT g.*, k, CAST(k AS DOUBLE) / (gap + 1) AS t FROM g, range(1, gap + 1) AS s(k)),
e AS (
  SELECT location_id, CAST(date + CAST(k AS INTEGER) AS DATE) AS date,
         CAST(round_even(max_aqi + (b_max - max_aqi) * t, 0) AS INTEGER) AS max_aqi,
         mean_aqi + (b_mean - mean_aqi) * t AS mean_aqi,
         CAST(round_even(min_aqi + (b_min - min_aqi) * t, 0) AS INTEGER) AS min_aqi,
         true AS is_interpolated
  FROM k)
SELECT * FROM e
WHERE NOT EXISTS (SELECT 1 FROM daily_aggregates d WHERE d.location_id = e.location_id AND d.date = e.date)
