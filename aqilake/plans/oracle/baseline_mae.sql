-- Test-set MAE of predicting the target by lag1.
WITH r AS (SELECT location_id, date, max_aqi, mean_aqi, min_aqi FROM daily_aggregates WHERE NOT coalesce(is_interpolated, false)),
f AS (
  SELECT location_id, date, max_aqi,
    CAST(lag(max_aqi, 1) OVER w AS DOUBLE) AS lag1, CAST(lag(max_aqi, 2) OVER w AS DOUBLE) AS lag2,
    CAST(lag(max_aqi, 3) OVER w AS DOUBLE) AS lag3,
    CASE WHEN count(max_aqi) OVER w3 = 3 THEN avg(max_aqi) OVER w3 END AS roll3,
    CASE WHEN count(max_aqi) OVER w7 = 7 THEN avg(max_aqi) OVER w7 END AS roll7,
    CAST(lead(max_aqi) OVER w AS DOUBLE) AS target
  FROM r
  WINDOW w AS (PARTITION BY location_id ORDER BY date),
         w3 AS (PARTITION BY location_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         w7 AS (PARTITION BY location_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
t AS (SELECT * FROM f WHERE lag1 IS NOT NULL AND lag2 IS NOT NULL AND lag3 IS NOT NULL
      AND roll3 IS NOT NULL AND roll7 IS NOT NULL AND target IS NOT NULL),
s AS (SELECT *, row_number() OVER (ORDER BY location_id, date) AS pos, count(*) OVER () AS n FROM t),
p AS (SELECT *, (n < 20 OR pos <= floor(0.8 * n)) AS in_train, (n < 20 OR pos > floor(0.8 * n)) AS in_test FROM s)
SELECT 'lag1' AS column, CAST(count(*) AS BIGINT) AS n_test, avg(abs(target - lag1)) AS mae FROM p WHERE in_test
