-- Alert transitions for this run's persistence forecasts against stored alert state.
WITH r AS (SELECT location_id, date, max_aqi FROM daily_aggregates WHERE NOT coalesce(is_interpolated, false)),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY date DESC) <= 10),
s AS (SELECT location_id, max(date) AS date, arg_max(max_aqi, date) FILTER (WHERE max_aqi IS NOT NULL) AS max_aqi
      FROM l GROUP BY 1),
new AS (SELECT location_id, CAST(date + 1 AS DATE) AS target_date, CAST(round_even(max_aqi, 0) AS INTEGER) AS forecast_aqi,
               'persistence' AS model_name
        FROM s WHERE max_aqi IS NOT NULL AND location_id IN (SELECT id FROM locations)),
t AS (SELECT n.location_id, n.target_date, n.forecast_aqi, coalesce(s.in_alert, false) AS was,
             n.forecast_aqi >= 100 AS now, s.alert_started_at AS started
      FROM new n LEFT JOIN alert_state s USING (location_id))
SELECT location_id, target_date, forecast_aqi,
  CASE WHEN NOT was AND now THEN 'alert' WHEN was AND NOT now THEN 'all_clear' ELSE 'none' END AS event,
  now AS in_alert,
  CASE WHEN NOT was AND now THEN TIMESTAMPTZ '2026-06-14 12:00:00+00'
       WHEN was AND now THEN coalesce(started, TIMESTAMPTZ '2026-06-14 12:00:00+00') END AS alert_started_at,
  forecast_aqi AS last_forecast_aqi
FROM t
