-- Daily roll-up of current-feed readings fetched within two days after the day's end, each counted once.
WITH r AS (
  SELECT n.* FROM {normalize_current_records} n
  JOIN (SELECT DISTINCT payload_id, fetched_at FROM current_payloads) USING (payload_id)
  WHERE aqi IS NOT NULL AND location_id IN (SELECT id FROM locations)
    AND fetched_at < CAST(CAST(timestamp_utc AS DATE) AS TIMESTAMPTZ) + INTERVAL 3 DAY
  QUALIFY row_number() OVER (
    PARTITION BY location_id, timestamp_utc, pollutant, CASE WHEN pollutant IS NULL THEN (payload_id, record_index) END
    ORDER BY payload_id, record_index) = 1)
SELECT location_id, CAST(timestamp_utc AS DATE) AS date,
       max(aqi) AS max_aqi, avg(aqi) AS mean_aqi, min(aqi) AS min_aqi
FROM r GROUP BY 1, 2
