-- Historical records that are 24-hour averages with an index value.
WITH v AS (SELECT request_id, location_id, body FROM historical_payloads
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.Data')) = 'ARRAY'),
recs AS (SELECT request_id, location_id, CAST(i AS INTEGER) AS record_index, json_extract(body, '$.Data[' || i || ']') AS rec
         FROM v, range(CAST(json_array_length(json_extract(body, '$.Data')) AS BIGINT)) t(i)),
h AS (SELECT request_id, location_id, record_index,
        json_extract_string(rec, '$.date_local') AS date_local, json_extract_string(rec, '$.parameter_code') AS parameter_code,
        json_extract_string(rec, '$.parameter') AS parameter, json_extract_string(rec, '$.sample_duration_code') AS sample_duration_code,
        CASE WHEN json_type(json_extract(rec, '$.aqi')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(rec, '$.aqi') AS DOUBLE)) AS INTEGER) END AS aqi
      FROM recs)
SELECT request_id, record_index, location_id, parameter_code, aqi FROM h WHERE sample_duration_code = 'X' AND aqi IS NOT NULL
