-- Locations whose latest forest forecast reaches 100, and the largest current forecast.
WITH cur AS (
  SELECT location_id, target_date, forecast_aqi, created_at FROM forecasts WHERE model_name = 'random_forest_v1'
  QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY target_date DESC, forecast_aqi DESC) = 1)
SELECT CAST(count(*) AS BIGINT) AS n_locations, CAST(count(*) FILTER (WHERE forecast_aqi >= 100) AS BIGINT) AS n_over,
       max(forecast_aqi) AS max_forecast_aqi FROM cur
