-- Forecasts paired with the daily maximum of their target date, from the cutoff on.
WITH nd AS (SELECT d.* FROM daily_aggregates d JOIN locations l ON d.location_id = l.id),
cut AS (SELECT max(date) - 60 AS c FROM nd)
SELECT f.location_id, l.name, f.target_date, f.model_name, f.forecast_aqi, d.max_aqi AS actual_aqi
FROM forecasts f JOIN locations l ON f.location_id = l.id
JOIN daily_aggregates d ON d.location_id = f.location_id AND d.date = f.target_date
WHERE f.target_date >= (SELECT c FROM cut)
