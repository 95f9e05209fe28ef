-- Readings moved from local to UTC time where their record names the zone; the first arrival of each key stays.
WITH zones(zone, hours) AS (VALUES ('PST', 8), ('PDT', 7), ('MST', 7), ('MDT', 6), ('CST', 6), ('CDT', 5), ('EST', 5), ('EDT', 4), ('AKST', 9), ('AKDT', 8), ('HST', 10)),
r AS (
  SELECT id, location_id, timestamp_utc + to_hours(coalesce(hours, 0)) AS timestamp_utc, CAST(timestamp_utc AS DATE) AS local_date,
         aqi, pollutant, hours IS NOT NULL AS corrected
  FROM observations LEFT JOIN zones ON zone = CASE WHEN json_valid(raw_json) THEN json_extract_string(raw_json, '$.LocalTimeZone') END)
SELECT * FROM r
QUALIFY row_number() OVER (PARTITION BY location_id, timestamp_utc, pollutant, CASE WHEN pollutant IS NULL THEN id END ORDER BY id) = 1
