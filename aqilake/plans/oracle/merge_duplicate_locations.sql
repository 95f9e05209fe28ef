-- The daily table after places with one name are folded into their smallest id.
WITH kept AS (SELECT id, min(id) OVER (PARTITION BY lower(trim(name))) AS kept_id FROM locations)
SELECT coalesce(kept_id, location_id) AS location_id, date, max_aqi, mean_aqi, min_aqi, coalesce(is_interpolated, false) AS is_interpolated
FROM daily_aggregates LEFT JOIN kept ON id = location_id
QUALIFY row_number() OVER (
  PARTITION BY coalesce(kept_id, location_id), date ORDER BY coalesce(is_interpolated, false), max_aqi IS NULL, daily_aggregates.location_id) = 1
