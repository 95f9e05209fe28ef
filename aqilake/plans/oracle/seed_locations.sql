-- Locations plus the five configured places (ids 1 to 5) whose id is not stored.
WITH seeds(id, name, latitude, longitude) AS (VALUES
  (1, 'Portland', 45.5152, -122.6784), (2, 'Eugene', 44.0521, -123.0868), (3, 'Salem', 44.9429, -123.0351),
  (4, 'Bend', 44.0582, -121.3153), (5, 'Medford', 42.3265, -122.8756))
SELECT id, name, latitude, longitude FROM locations
UNION ALL
SELECT CAST(id AS BIGINT), name, CAST(latitude AS DOUBLE), CAST(longitude AS DOUBLE) FROM seeds
WHERE id NOT IN (SELECT id FROM locations WHERE id IS NOT NULL)
