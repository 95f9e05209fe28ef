-- State machine replayed over each location's forest forecasts in date order.
WITH f AS (
  SELECT location_id, target_date, forecast_aqi, created_at, forecast_aqi >= 100 AS now
  FROM forecasts WHERE model_name = 'random_forest_v1'),
e AS (
  SELECT *, coalesce(lag(now) OVER (PARTITION BY location_id ORDER BY target_date), false) AS was FROM f),
v AS (
  SELECT *, CASE WHEN NOT was AND now THEN 'alert' WHEN was AND NOT now THEN 'all_clear' ELSE 'none' END AS event FROM e)
SELECT location_id, target_date, forecast_aqi, event, now AS in_alert,
  CASE WHEN now THEN last_value(CASE WHEN event = 'alert' THEN created_at END IGNORE NULLS)
       OVER (PARTITION BY location_id ORDER BY target_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END
  AS alert_started_at
FROM v
