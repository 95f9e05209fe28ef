-- Each change of a reading's index in the current feed, with the time it was known.
WITH n AS (
  SELECT n.*, fetched_at, json_extract_string(CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[' || record_index || ']') ELSE json(body) END, '$.ReportingArea') AS reporting_area
  FROM {normalize_current_records} n JOIN (SELECT DISTINCT payload_id, fetched_at, body FROM current_payloads) USING (payload_id)
  WHERE aqi IS NOT NULL),
c AS (
  SELECT *, lag(aqi) OVER (PARTITION BY location_id, reporting_area, timestamp_utc, pollutant ORDER BY payload_id, record_index) AS before FROM n)
SELECT location_id, reporting_area, timestamp_utc, pollutant, CAST(row_number() OVER w AS INTEGER) AS version, aqi,
       fetched_at AS known_from, lead(fetched_at) OVER w AS known_until
FROM c WHERE before IS NULL OR before <> aqi
WINDOW w AS (PARTITION BY location_id, reporting_area, timestamp_utc, pollutant ORDER BY payload_id, record_index)
