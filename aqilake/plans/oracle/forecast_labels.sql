-- Five-band display label of every stored forecast.
SELECT location_id, target_date, model_name, forecast_aqi, CASE WHEN forecast_aqi IS NULL THEN NULL WHEN forecast_aqi <= 50 THEN 'Good' WHEN forecast_aqi <= 100 THEN 'Moderate'
 WHEN forecast_aqi <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN forecast_aqi <= 200 THEN 'Unhealthy' ELSE 'Very Unhealthy' END AS label FROM forecasts
