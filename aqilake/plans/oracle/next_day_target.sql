-- The next real row's maximum per location.
WITH r AS (SELECT location_id, date, max_aqi, mean_aqi, min_aqi FROM daily_aggregates WHERE NOT coalesce(is_interpolated, false))
SELECT location_id, date, CAST(lead(max_aqi) OVER (PARTITION BY location_id ORDER BY date) AS DOUBLE) AS target
FROM r
