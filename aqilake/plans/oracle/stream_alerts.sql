-- Alert and all-clear events of the forest forecasts, replayed per location in date order.
WITH f AS (
  SELECT location_id, target_date, forecast_aqi, created_at, forecast_aqi >= 100 AS now
  FROM forecasts WHERE model_name = 'random_forest_v1'),
e AS (
  SELECT *, coalesce(lag(now) OVER (PARTITION BY location_id ORDER BY target_date), false) AS was FROM f)
SELECT location_id, target_date, forecast_aqi,
       CASE WHEN now THEN 'alert' ELSE 'all_clear' END AS event,
       CASE WHEN now THEN created_at END AS alert_started_at
FROM e WHERE was <> now
