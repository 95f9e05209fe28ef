-- One state-machine step for the latest forest forecasts against stored alert state.
WITH cur AS (
  SELECT location_id, target_date, forecast_aqi, created_at FROM forecasts WHERE model_name = 'random_forest_v1'
  QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY target_date DESC, forecast_aqi DESC) = 1),
t AS (
  SELECT c.location_id, c.target_date, c.forecast_aqi, coalesce(s.in_alert, false) AS was,
         c.forecast_aqi >= 100 AS now, s.alert_started_at AS started
  FROM cur c LEFT JOIN alert_state s USING (location_id)),
tr AS (
  SELECT location_id, target_date, forecast_aqi,
    CASE WHEN NOT was AND now THEN 'alert' WHEN was AND NOT now THEN 'all_clear' ELSE 'none' END AS event,
    now AS in_alert,
    CASE WHEN NOT was AND now THEN TIMESTAMPTZ '2026-06-14 12:00:00+00'
         WHEN was AND now THEN coalesce(started, TIMESTAMPTZ '2026-06-14 12:00:00+00') END AS alert_started_at,
    forecast_aqi AS last_forecast_aqi
  FROM t)
SELECT * FROM tr
