-- First arrival (smallest id) per (location, hour, pollutant); null pollutants never merge.
SELECT id, location_id, timestamp_utc, aqi, category, pollutant
FROM observations
QUALIFY row_number() OVER (
  PARTITION BY location_id, timestamp_utc, pollutant, CASE WHEN pollutant IS NULL THEN id END
  ORDER BY id) = 1
