-- Last ten real rows of each location.
WITH r AS (SELECT location_id, date, max_aqi, mean_aqi, min_aqi FROM daily_aggregates WHERE NOT coalesce(is_interpolated, false))
SELECT location_id, date, max_aqi, mean_aqi, min_aqi FROM r
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY date DESC) <= 10
