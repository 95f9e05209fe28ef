-- Mean daily maximum of each location's real rows.
WITH r AS (SELECT location_id, date, max_aqi, mean_aqi, min_aqi FROM daily_aggregates WHERE NOT coalesce(is_interpolated, false))
SELECT location_id, avg(max_aqi) AS mean_max_aqi FROM r WHERE max_aqi IS NOT NULL GROUP BY 1
