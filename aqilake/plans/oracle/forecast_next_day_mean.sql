-- Mean of each known location's real daily maxima, forecast for the day after its last real date.
WITH r AS (SELECT location_id, date, max_aqi FROM daily_aggregates WHERE NOT coalesce(is_interpolated, false)),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY date DESC) <= 10),
s AS (SELECT location_id, max(date) AS date, arg_max(max_aqi, date) FILTER (WHERE max_aqi IS NOT NULL) AS max_aqi
      FROM l GROUP BY 1),
m AS (SELECT location_id, avg(max_aqi) AS mu FROM r WHERE max_aqi IS NOT NULL GROUP BY 1)
SELECT s.location_id, CAST(s.date + 1 AS DATE) AS target_date, CAST(round_even(m.mu, 0) AS INTEGER) AS forecast_aqi,
       'mean' AS model_name
FROM s JOIN m USING (location_id)
WHERE s.location_id IN (SELECT id FROM locations)
