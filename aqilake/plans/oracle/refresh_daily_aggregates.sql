-- Daily table after upserting aggregates of known locations' readings since as_of minus two days.
WITH r AS (
  SELECT location_id, timestamp_utc, aqi FROM observations
  WHERE timestamp_utc >= TIMESTAMPTZ '2026-06-12 12:00:00+00' AND location_id IN (SELECT id FROM locations)
  QUALIFY row_number() OVER (PARTITION BY location_id, timestamp_utc, pollutant, CASE WHEN pollutant IS NULL THEN id END ORDER BY id) = 1),
fresh AS (SELECT location_id, CAST(timestamp_utc AS DATE) AS date, max(aqi) AS max_aqi, avg(aqi) AS mean_aqi,
                 min(aqi) AS min_aqi FROM r GROUP BY 1, 2)
SELECT location_id, date, max_aqi, mean_aqi, min_aqi, false AS is_interpolated FROM fresh
UNION ALL
SELECT location_id, date, max_aqi, mean_aqi, min_aqi, coalesce(is_interpolated, false) FROM daily_aggregates d
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.location_id = d.location_id AND f.date = d.date)
