-- Missing days crossed with each location's parameter codes and county codes.
WITH cal AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2025-12-10', DATE '2026-05-17', INTERVAL 1 DAY) t(d)),
missing AS (
  SELECT l.id AS location_id, c.date FROM locations l, cal c
  WHERE NOT EXISTS (SELECT 1 FROM daily_aggregates d WHERE d.location_id = l.id AND d.date = c.date)),
codes AS (
  SELECT DISTINCT o.location_id, CASE o.pollutant WHEN 'PM2.5' THEN '88101' ELSE '44201' END AS param_code
  FROM observations o JOIN locations l ON o.location_id = l.id WHERE o.pollutant IN ('PM2.5', 'O3'))
SELECT m.location_id, m.date, k.param_code, lc.state_code, lc.county_code,
       strftime(m.date, '%Y%m%d') AS bdate, strftime(m.date, '%Y%m%d') AS edate
FROM missing m JOIN codes k USING (location_id) JOIN location_counties lc USING (location_id)
