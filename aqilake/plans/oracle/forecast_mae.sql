-- One pooled MAE over all forecast-actual pairs.
WITH nd AS (SELECT d.* FROM daily_aggregates d JOIN locations l ON d.location_id = l.id),
cut AS (SELECT max(date) - 60 AS c FROM nd),
p AS (
  SELECT f.forecast_aqi, d.max_aqi AS actual_aqi
  FROM forecasts f JOIN locations l ON f.location_id = l.id
  JOIN daily_aggregates d ON d.location_id = f.location_id AND d.date = f.target_date
  WHERE f.target_date >= (SELECT c FROM cut))
SELECT CAST(count(*) FILTER (WHERE forecast_aqi IS NOT NULL AND actual_aqi IS NOT NULL) AS BIGINT) AS n_pairs,
       avg(abs(forecast_aqi - actual_aqi)) AS mae FROM p
