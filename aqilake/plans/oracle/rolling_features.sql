-- Trailing 3- and 7-row means including the current row; null unless full.
WITH r AS (SELECT location_id, date, max_aqi, mean_aqi, min_aqi FROM daily_aggregates WHERE NOT coalesce(is_interpolated, false))
SELECT location_id, date,
  CASE WHEN count(max_aqi) OVER (PARTITION BY location_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
       THEN avg(max_aqi) OVER (PARTITION BY location_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS roll3,
  CASE WHEN count(max_aqi) OVER (PARTITION BY location_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7
       THEN avg(max_aqi) OVER (PARTITION BY location_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS roll7
FROM r
