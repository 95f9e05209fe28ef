-- One newest forecast per location name, with label and alert flag.
WITH n AS (SELECT f.*, l.name FROM forecasts f JOIN locations l ON f.location_id = l.id),
c AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY name
      ORDER BY target_date DESC, model_name DESC NULLS LAST, location_id DESC, forecast_aqi DESC) = 1)
SELECT name, location_id, target_date, forecast_aqi, model_name, CASE WHEN forecast_aqi IS NULL THEN NULL WHEN forecast_aqi <= 50 THEN 'Good' WHEN forecast_aqi <= 100 THEN 'Moderate'
 WHEN forecast_aqi <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN forecast_aqi <= 200 THEN 'Unhealthy' ELSE 'Very Unhealthy' END AS label, forecast_aqi >= 100 AS is_alert FROM c
