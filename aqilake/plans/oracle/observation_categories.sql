-- Category recomputed from the index, and whether the stored one disagrees.
WITH c AS (
  SELECT id, aqi, category,
    CASE WHEN aqi IS NULL THEN NULL
         WHEN aqi BETWEEN 0 AND 50 THEN 'Good' WHEN aqi BETWEEN 51 AND 100 THEN 'Moderate'
         WHEN aqi BETWEEN 101 AND 150 THEN 'Unhealthy for Sensitive Groups'
         WHEN aqi BETWEEN 151 AND 200 THEN 'Unhealthy' WHEN aqi BETWEEN 201 AND 300 THEN 'Very Unhealthy'
         ELSE 'Hazardous' END AS expected_category
  FROM observations)
SELECT id, aqi, category, expected_category,
       coalesce(category IS NOT NULL AND category IS DISTINCT FROM expected_category, false) AS mismatch
FROM c
