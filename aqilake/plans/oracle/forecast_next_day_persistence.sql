-- Persistence forecast for the day after each known location's last real date.
WITH r AS (SELECT location_id, date, max_aqi, mean_aqi, min_aqi FROM daily_aggregates WHERE NOT coalesce(is_interpolated, false)),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY date DESC) <= 10),
f AS (
  SELECT location_id, date, CAST(max_aqi AS DOUBLE) AS max_aqi,
    CAST(lag(max_aqi, 1) OVER w AS DOUBLE) AS lag1, CAST(lag(max_aqi, 2) OVER w AS DOUBLE) AS lag2,
    CAST(lag(max_aqi, 3) OVER w AS DOUBLE) AS lag3,
    CASE WHEN count(max_aqi) OVER w3 = 3 THEN avg(max_aqi) OVER w3 END AS roll3,
    CASE WHEN count(max_aqi) OVER w7 = 7 THEN avg(max_aqi) OVER w7 END AS roll7
  FROM l
  WINDOW w AS (PARTITION BY location_id ORDER BY date),
         w3 AS (PARTITION BY location_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         w7 AS (PARTITION BY location_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
s AS (
  SELECT location_id, max(date) AS date,
    arg_max(max_aqi, date) FILTER (WHERE max_aqi IS NOT NULL) AS max_aqi,
    arg_max(lag1, date) FILTER (WHERE lag1 IS NOT NULL) AS lag1,
    arg_max(lag2, date) FILTER (WHERE lag2 IS NOT NULL) AS lag2,
    arg_max(lag3, date) FILTER (WHERE lag3 IS NOT NULL) AS lag3,
    arg_max(roll3, date) FILTER (WHERE roll3 IS NOT NULL) AS roll3,
    arg_max(roll7, date) FILTER (WHERE roll7 IS NOT NULL) AS roll7
  FROM f GROUP BY 1)
SELECT location_id, CAST(date + 1 AS DATE) AS target_date, CAST(round_even(max_aqi, 0) AS INTEGER) AS forecast_aqi,
       'persistence' AS model_name
FROM s WHERE max_aqi IS NOT NULL AND location_id IN (SELECT id FROM locations)
