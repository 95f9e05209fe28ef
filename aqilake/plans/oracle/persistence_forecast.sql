-- Each real row's own maximum as the prediction.
WITH r AS (SELECT location_id, date, max_aqi, mean_aqi, min_aqi FROM daily_aggregates WHERE NOT coalesce(is_interpolated, false))
SELECT location_id, date, CAST(max_aqi AS DOUBLE) AS prediction FROM r
