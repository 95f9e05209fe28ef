-- Max, mean and min index per location and UTC day over first-arrival readings.
WITH r AS (
  SELECT location_id, timestamp_utc, aqi FROM observations
  QUALIFY row_number() OVER (
    PARTITION BY location_id, timestamp_utc, pollutant, CASE WHEN pollutant IS NULL THEN id END
    ORDER BY id) = 1)
SELECT location_id, CAST(timestamp_utc AS DATE) AS date,
       max(aqi) AS max_aqi, avg(aqi) AS mean_aqi, min(aqi) AS min_aqi
FROM r GROUP BY 1, 2
