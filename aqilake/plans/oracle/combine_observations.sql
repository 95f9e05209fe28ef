-- Current and historical rows in one set; current first, null pollutants all kept.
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
  FROM f WHERE day IS NOT NULL AND hour BETWEEN 0 AND 23),
hv AS (SELECT request_id, location_id, body FROM historical_payloads
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.Data')) = 'ARRAY'),
hrecs AS (SELECT request_id, location_id, CAST(i AS INTEGER) AS record_index, json_extract(body, '$.Data[' || i || ']') AS rec
         FROM hv, range(CAST(json_array_length(json_extract(body, '$.Data')) AS BIGINT)) t(i)),
h AS (SELECT request_id, location_id, record_index,
        json_extract_string(rec, '$.date_local') AS date_local, json_extract_string(rec, '$.parameter_code') AS parameter_code,
        json_extract_string(rec, '$.parameter') AS parameter, json_extract_string(rec, '$.sample_duration_code') AS sample_duration_code,
        CASE WHEN json_type(json_extract(rec, '$.aqi')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(rec, '$.aqi') AS DOUBLE)) AS INTEGER) END AS aqi
      FROM hrecs),
k AS (SELECT request_id, record_index, location_id, CAST(try_strptime(date_local, '%Y-%m-%d') AS TIMESTAMPTZ) AS timestamp_utc, aqi,
        CASE WHEN aqi BETWEEN 0 AND 50 THEN 'Good' WHEN aqi BETWEEN 51 AND 100 THEN 'Moderate'
             WHEN aqi BETWEEN 101 AND 150 THEN 'Unhealthy for Sensitive Groups' WHEN aqi BETWEEN 151 AND 200 THEN 'Unhealthy'
             WHEN aqi BETWEEN 201 AND 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS category,
        CASE parameter_code WHEN '88101' THEN 'PM2.5' WHEN '44201' THEN 'O3' ELSE parameter END AS pollutant
      FROM h WHERE sample_duration_code = 'X' AND aqi IS NOT NULL AND regexp_full_match(date_local, '\d{4}-\d{2}-\d{2}')),
hn AS (SELECT * FROM k WHERE timestamp_utc IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY location_id, timestamp_utc, pollutant ORDER BY request_id, record_index) = 1),
u AS (
  SELECT 0 AS rk, 'current' AS source, payload_id AS source_id, record_index, location_id,
         CAST(timestamp_utc AS TIMESTAMPTZ) AS timestamp_utc, aqi, category, pollutant FROM n WHERE aqi IS NOT NULL
  UNION ALL
  SELECT 1, 'historical', request_id, record_index, location_id, timestamp_utc, aqi, category, pollutant FROM hn)
SELECT source, source_id, record_index, location_id, timestamp_utc, aqi, category, pollutant FROM u
QUALIFY row_number() OVER (PARTITION BY location_id, timestamp_utc, pollutant,
  CASE WHEN pollutant IS NULL THEN rk END, CASE WHEN pollutant IS NULL THEN source_id END,
  CASE WHEN pollutant IS NULL THEN record_index END ORDER BY rk, source_id, record_index) = 1
