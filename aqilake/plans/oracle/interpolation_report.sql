-- Per location: real rows, new estimates, gaps of 8+ days, too few anchors.
WITH r AS (
  SELECT location_id, date, lead(date) OVER (PARTITION BY location_id ORDER BY date) AS nxt
  FROM daily_aggregates WHERE NOT coalesce(is_interpolated, false)),
g AS (SELECT location_id, date, CAST(nxt - date - 1 AS INTEGER) AS gap FROM r WHERE nxt IS NOT NULL),
est AS (
  SELECT g.location_id, CAST(g.date + CAST(k AS INTEGER) AS DATE) AS d
  FROM g, range(1, g.gap + 1) AS s(k) WHERE g.gap BETWEEN 1 AND 7),
newest AS (
  SELECT location_id, count(*) AS n FROM est
  WHERE NOT EXISTS (SELECT 1 FROM daily_aggregates x WHERE x.location_id = est.location_id AND x.date = est.d)
  GROUP BY 1),
longg AS (SELECT location_id, count(*) AS n FROM g WHERE gap >= 8 GROUP BY 1),
base AS (SELECT location_id, count(*) FILTER (WHERE NOT coalesce(is_interpolated, false)) AS real_rows
         FROM daily_aggregates GROUP BY 1)
SELECT b.location_id, CAST(b.real_rows AS BIGINT) AS real_rows,
       CAST(coalesce(n.n, 0) AS BIGINT) AS new_estimates, CAST(coalesce(l.n, 0) AS BIGINT) AS long_gaps,
       b.real_rows < 2 AS too_few_anchors
FROM base b LEFT JOIN newest n USING (location_id) LEFT JOIN longg l USING (location_id)
