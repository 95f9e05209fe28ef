-- Per model and forecast value: polluted days at or above it, below it, and other days alike.
WITH p AS (
  SELECT model_name, forecast_aqi, d.max_aqi >= 100 AS polluted
  FROM forecasts f JOIN daily_aggregates d ON d.location_id = f.location_id AND d.date = f.target_date
  WHERE NOT coalesce(d.is_interpolated, false) AND d.max_aqi IS NOT NULL),
t AS (SELECT DISTINCT model_name, forecast_aqi AS threshold FROM p)
SELECT t.model_name, threshold,
       count(*) FILTER (polluted AND forecast_aqi >= threshold) AS caught,
       count(*) FILTER (polluted AND forecast_aqi < threshold) AS missed,
       count(*) FILTER (NOT polluted AND forecast_aqi >= threshold) AS false_alarms,
       count(*) FILTER (NOT polluted AND forecast_aqi < threshold) AS quiet
FROM t JOIN p ON p.model_name IS NOT DISTINCT FROM t.model_name GROUP BY ALL
