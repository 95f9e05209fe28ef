-- Current-feed records whose upper-cased name is PM2.5 or O3.
WITH p AS (SELECT DISTINCT payload_id, location_id, fetched_at, body FROM current_payloads),
v AS (SELECT * FROM p WHERE body IS NOT NULL AND json_valid(body)),
recs AS (
  SELECT payload_id, location_id, CAST(i AS INTEGER) AS record_index, json_extract(body, '$[' || i || ']') AS rec
  FROM v, range(CAST(json_array_length(body) AS BIGINT)) t(i) WHERE json_type(body) = 'ARRAY'
  UNION ALL
  SELECT payload_id, location_id, 0, json(body) FROM v WHERE json_type(body) NOT IN ('ARRAY', 'NULL'))
SELECT payload_id, record_index, location_id, json_extract_string(rec, '$.ParameterName') AS parameter_name
FROM recs WHERE upper(coalesce(json_extract_string(rec, '$.ParameterName'), '')) IN ('PM2.5', 'O3')
