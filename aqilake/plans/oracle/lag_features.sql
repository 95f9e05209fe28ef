-- Previous one, two and three real rows' maximum per location.
WITH r AS (SELECT location_id, date, max_aqi, mean_aqi, min_aqi FROM daily_aggregates WHERE NOT coalesce(is_interpolated, false))
SELECT location_id, date, max_aqi,
       CAST(lag(max_aqi, 1) OVER w AS DOUBLE) AS lag1, CAST(lag(max_aqi, 2) OVER w AS DOUBLE) AS lag2,
       CAST(lag(max_aqi, 3) OVER w AS DOUBLE) AS lag3
FROM r WINDOW w AS (PARTITION BY location_id ORDER BY date)
