-- Stored forecasts at or above 100.
SELECT location_id, target_date, forecast_aqi, model_name, created_at FROM forecasts WHERE forecast_aqi >= 100
