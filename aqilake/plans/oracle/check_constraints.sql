-- Not-null, unique-key and foreign-key violations per stored table and rule.
SELECT 'locations' AS table_name, 'not_null:name' AS rule, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS violations FROM locations
UNION ALL SELECT 'locations', 'unique', count(id) - count(DISTINCT id) FROM locations
UNION ALL SELECT 'observations', 'not_null:location_id', count(*) FILTER (WHERE location_id IS NULL) FROM observations
UNION ALL SELECT 'observations', 'not_null:timestamp_utc', count(*) FILTER (WHERE timestamp_utc IS NULL) FROM observations
UNION ALL SELECT 'observations', 'not_null:aqi', count(*) FILTER (WHERE aqi IS NULL) FROM observations
UNION ALL SELECT 'observations', 'unique', coalesce(sum(n - 1), 0) FROM (
  SELECT count(*) AS n FROM observations WHERE location_id IS NOT NULL AND timestamp_utc IS NOT NULL AND pollutant IS NOT NULL
  GROUP BY location_id, timestamp_utc, pollutant)
UNION ALL SELECT 'observations', 'foreign_key', count(*) FROM observations
  WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT id FROM locations WHERE id IS NOT NULL)
UNION ALL SELECT 'daily_aggregates', 'not_null:location_id', count(*) FILTER (WHERE location_id IS NULL) FROM daily_aggregates
UNION ALL SELECT 'daily_aggregates', 'not_null:date', count(*) FILTER (WHERE date IS NULL) FROM daily_aggregates
UNION ALL SELECT 'daily_aggregates', 'not_null:is_interpolated', count(*) FILTER (WHERE is_interpolated IS NULL) FROM daily_aggregates
UNION ALL SELECT 'daily_aggregates', 'unique', coalesce(sum(n - 1), 0) FROM (
  SELECT count(*) AS n FROM daily_aggregates WHERE location_id IS NOT NULL AND date IS NOT NULL GROUP BY location_id, date)
UNION ALL SELECT 'daily_aggregates', 'foreign_key', count(*) FROM daily_aggregates
  WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT id FROM locations WHERE id IS NOT NULL)
UNION ALL SELECT 'forecasts', 'not_null:location_id', count(*) FILTER (WHERE location_id IS NULL) FROM forecasts
UNION ALL SELECT 'forecasts', 'not_null:target_date', count(*) FILTER (WHERE target_date IS NULL) FROM forecasts
UNION ALL SELECT 'forecasts', 'not_null:forecast_aqi', count(*) FILTER (WHERE forecast_aqi IS NULL) FROM forecasts
UNION ALL SELECT 'forecasts', 'not_null:created_at', count(*) FILTER (WHERE created_at IS NULL) FROM forecasts
UNION ALL SELECT 'forecasts', 'unique', coalesce(sum(n - 1), 0) FROM (
  SELECT count(*) AS n FROM forecasts WHERE location_id IS NOT NULL AND target_date IS NOT NULL AND model_name IS NOT NULL
  GROUP BY location_id, target_date, model_name)
UNION ALL SELECT 'forecasts', 'foreign_key', count(*) FROM forecasts
  WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT id FROM locations WHERE id IS NOT NULL)
UNION ALL SELECT 'alert_state', 'not_null:location_id', count(*) FILTER (WHERE location_id IS NULL) FROM alert_state
UNION ALL SELECT 'alert_state', 'not_null:in_alert', count(*) FILTER (WHERE in_alert IS NULL) FROM alert_state
UNION ALL SELECT 'alert_state', 'unique', count(*) FILTER (WHERE location_id IS NOT NULL) - count(DISTINCT location_id) FROM alert_state
UNION ALL SELECT 'alert_state', 'foreign_key', count(*) FROM alert_state
  WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT id FROM locations WHERE id IS NOT NULL)
