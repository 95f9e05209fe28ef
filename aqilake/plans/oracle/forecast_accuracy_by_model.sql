-- Per model: pairs with a real actual, MAE and mean signed error.
WITH nd AS (SELECT d.* FROM daily_aggregates d JOIN locations l ON d.location_id = l.id),
cut AS (SELECT max(date) - 60 AS c FROM nd),
p AS (
  SELECT f.model_name, f.forecast_aqi, d.max_aqi AS actual_aqi
  FROM forecasts f JOIN locations l ON f.location_id = l.id
  JOIN daily_aggregates d ON d.location_id = f.location_id AND d.date = f.target_date
  WHERE f.target_date >= (SELECT c FROM cut) AND NOT coalesce(d.is_interpolated, false))
SELECT model_name, CAST(count(actual_aqi) AS BIGINT) AS n_pairs,
       avg(abs(forecast_aqi - actual_aqi)) AS mae, avg(CAST(forecast_aqi - actual_aqi AS DOUBLE)) AS bias
FROM p GROUP BY 1
