-- Outbox messages for the alerts and all-clears of one state-machine step.
WITH cur AS (
  SELECT location_id, target_date, forecast_aqi FROM forecasts WHERE model_name = 'random_forest_v1'
  QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY target_date DESC, forecast_aqi DESC) = 1),
t AS (SELECT c.*, coalesce(s.in_alert, false) AS was, c.forecast_aqi >= 100 AS now
      FROM cur c LEFT JOIN alert_state s USING (location_id)),
e AS (SELECT t.*, CASE WHEN NOT was AND now THEN 'alert' ELSE 'all_clear' END AS event FROM t WHERE was <> now)
SELECT e.location_id, TIMESTAMPTZ '2026-06-14 12:00:00+00' AS as_of, e.event, l.name AS location_name,
  e.forecast_aqi, e.target_date, 100 AS threshold,
  CASE WHEN e.event = 'alert' THEN printf('Air quality alert: %s forecast AQI %d', l.name, e.forecast_aqi)
       ELSE printf('Air quality all clear: %s', l.name) END AS subject,
  CASE WHEN e.event = 'alert'
       THEN printf('The forecast air quality index for %s on %s is %d, at or above the alert threshold of %d.',
                   l.name, strftime(e.target_date, '%Y-%m-%d'), e.forecast_aqi, 100)
       ELSE printf('The forecast air quality index for %s on %s is %d, back below the alert threshold of %d.',
                   l.name, strftime(e.target_date, '%Y-%m-%d'), e.forecast_aqi, 100) END AS body
FROM e JOIN locations l ON e.location_id = l.id
