-- Days without a measured row, by the last step that their data reached.
WITH days AS (
  SELECT id AS location_id, CAST(day AS DATE) AS date FROM locations, generate_series(DATE '2025-12-10', DATE '2026-06-13', INTERVAL 1 DAY) s(day)),
missing AS (
  SELECT * FROM days ANTI JOIN (SELECT location_id, date FROM daily_aggregates WHERE NOT coalesce(is_interpolated, false)) USING (location_id, date))
SELECT location_id, date,
       (location_id, date) IN (SELECT (location_id, date) FROM daily_aggregates WHERE is_interpolated) AS estimated,
       CASE WHEN (location_id, date) IN (SELECT (location_id, CAST(timestamp_utc AS DATE)) FROM observations) THEN 'not_aggregated'
            WHEN (location_id, date) IN (SELECT (location_id, CAST(timestamp_utc AS DATE)) FROM {combine_observations}) THEN 'not_ingested'
            WHEN (location_id, date) IN (SELECT (location_id, CAST(fetched_at AS DATE)) FROM current_payloads) THEN 'no_usable_data'
            WHEN (location_id, strftime(date, '%Y%m%d')) IN (SELECT (location_id, bdate) FROM historical_payloads) THEN 'no_usable_data'
            ELSE 'never_fetched' END AS status
FROM missing
