-- Forecasts after upserting this run's persistence forecasts; created_at kept on a match.
WITH r AS (SELECT location_id, date, max_aqi FROM daily_aggregates WHERE NOT coalesce(is_interpolated, false)),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY date DESC) <= 10),
s AS (SELECT location_id, max(date) AS date, arg_max(max_aqi, date) FILTER (WHERE max_aqi IS NOT NULL) AS max_aqi
      FROM l GROUP BY 1),
new AS (SELECT location_id, CAST(date + 1 AS DATE) AS target_date, CAST(round_even(max_aqi, 0) AS INTEGER) AS forecast_aqi,
               'persistence' AS model_name
        FROM s WHERE max_aqi IS NOT NULL AND location_id IN (SELECT id FROM locations))
SELECT f.location_id, f.target_date, coalesce(n.forecast_aqi, f.forecast_aqi) AS forecast_aqi, f.model_name, f.created_at
FROM forecasts f LEFT JOIN new n
  ON f.location_id = n.location_id AND f.target_date = n.target_date AND f.model_name = n.model_name
UNION ALL
SELECT n.location_id, n.target_date, n.forecast_aqi, n.model_name, TIMESTAMPTZ '2026-06-14 12:00:00+00'
FROM new n WHERE NOT EXISTS (SELECT 1 FROM forecasts f
  WHERE f.location_id = n.location_id AND f.target_date = n.target_date AND f.model_name = n.model_name)
