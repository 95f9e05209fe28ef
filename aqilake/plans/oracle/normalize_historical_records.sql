-- Kept historical records at midnight UTC with mapped pollutant and category; first per key.
WITH v AS (SELECT request_id, location_id, body FROM historical_payloads
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.Data')) = 'ARRAY'),
recs AS (SELECT request_id, location_id, CAST(i AS INTEGER) AS record_index, json_extract(body, '$.Data[' || i || ']') AS rec
         FROM v, range(CAST(json_array_length(json_extract(body, '$.Data')) AS BIGINT)) t(i)),
h AS (SELECT request_id, location_id, record_index,
        json_extract_string(rec, '$.date_local') AS date_local, json_extract_string(rec, '$.parameter_code') AS parameter_code,
        json_extract_string(rec, '$.parameter') AS parameter, json_extract_string(rec, '$.sample_duration_code') AS sample_duration_code,
        CASE WHEN json_type(json_extract(rec, '$.aqi')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(rec, '$.aqi') AS DOUBLE)) AS INTEGER) END AS aqi
      FROM recs),
k AS (SELECT request_id, record_index, location_id, CAST(try_strptime(date_local, '%Y-%m-%d') AS TIMESTAMPTZ) AS timestamp_utc, aqi,
        CASE WHEN aqi BETWEEN 0 AND 50 THEN 'Good' WHEN aqi BETWEEN 51 AND 100 THEN 'Moderate'
             WHEN aqi BETWEEN 101 AND 150 THEN 'Unhealthy for Sensitive Groups' WHEN aqi BETWEEN 151 AND 200 THEN 'Unhealthy'
             WHEN aqi BETWEEN 201 AND 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS category,
        CASE parameter_code WHEN '88101' THEN 'PM2.5' WHEN '44201' THEN 'O3' ELSE parameter END AS pollutant
      FROM h WHERE sample_duration_code = 'X' AND aqi IS NOT NULL AND regexp_full_match(date_local, '\d{4}-\d{2}-\d{2}')),
hn AS (SELECT * FROM k WHERE timestamp_utc IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY location_id, timestamp_utc, pollutant ORDER BY request_id, record_index) = 1)
SELECT * FROM hn
