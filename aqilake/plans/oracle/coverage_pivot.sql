SELECT n.name, list(CASE WHEN p.name IS NULL THEN 0 ELSE 1 END ORDER BY c.day)::INT[] AS has_data
FROM (SELECT DISTINCT name FROM locations) n
CROSS JOIN (SELECT unnest(generate_series(DATE '2025-12-10', DATE '2026-05-16', INTERVAL 1 DAY))::DATE AS day) c
LEFT JOIN (SELECT DISTINCT l.name, d.date FROM daily_aggregates d JOIN locations l ON l.id = d.location_id) p
  ON p.name = n.name AND p.date = c.day
GROUP BY n.name
