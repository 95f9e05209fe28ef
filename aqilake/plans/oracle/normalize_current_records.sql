-- Current-feed records with a usable date and hour as observation rows.
WITH p AS (SELECT DISTINCT payload_id, location_id, fetched_at, body FROM current_payloads),
v AS (SELECT * FROM p WHERE body IS NOT NULL AND json_valid(body)),
recs AS (
  SELECT payload_id, location_id, CAST(i AS INTEGER) AS record_index, json_extract(body, '$[' || i || ']') AS rec
  FROM v, range(CAST(json_array_length(body) AS BIGINT)) t(i) WHERE json_type(body) = 'ARRAY'
  UNION ALL
  SELECT payload_id, location_id, 0, json(body) FROM v WHERE json_type(body) NOT IN ('ARRAY', 'NULL')),
f AS (
  SELECT payload_id, record_index, location_id,
    try_strptime(regexp_replace(json_extract_string(rec, '$.DateObserved'), '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS day,
    CASE WHEN json_type(json_extract(rec, '$.HourObserved')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(rec, '$.HourObserved') AS DOUBLE)) AS INTEGER) END AS hour,
    CASE WHEN json_type(json_extract(rec, '$.AQI')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(rec, '$.AQI') AS DOUBLE)) AS INTEGER) END AS aqi,
    json_extract_string(rec, '$.Category.Name') AS category,
    json_extract_string(rec, '$.ParameterName') AS pollutant
  FROM recs),
n AS (
  SELECT payload_id, record_index, location_id,
         CAST(day AS TIMESTAMP) + to_hours(hour) AS timestamp_utc, aqi, category, pollutant
  FROM f WHERE day IS NOT NULL AND hour BETWEEN 0 AND 23)
SELECT payload_id, record_index, location_id, CAST(timestamp_utc AS TIMESTAMPTZ) AS timestamp_utc, aqi, category, pollutant FROM n
