WITH f AS (
  SELECT location_id, target_date, max(forecast_aqi) AS aqi FROM forecasts
  WHERE model_name = 'random_forest_v1' GROUP BY ALL),
r AS (
  SELECT *, sum((aqi < 100)::INT) OVER (PARTITION BY location_id ORDER BY target_date) AS run,
         max(target_date) OVER (PARTITION BY location_id) AS newest FROM f),
e AS (
  SELECT location_id, min(target_date) AS start_date, max(target_date) AS end_date,
         max(target_date) = max(newest) AS ongoing, max(aqi) AS peak_forecast
  FROM r WHERE aqi >= 100 GROUP BY location_id, run)
SELECT e.*, count(d.max_aqi) AS measured_days, count(*) FILTER (d.max_aqi >= 100) AS polluted_days, max(d.max_aqi) AS peak_actual
FROM e LEFT JOIN daily_aggregates d ON d.location_id = e.location_id AND d.date BETWEEN start_date AND end_date
  AND d.is_interpolated IS NOT TRUE AND d.max_aqi IS NOT NULL
GROUP BY ALL
