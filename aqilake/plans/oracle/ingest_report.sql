-- Per location: normalised records fetched, inserted, duplicates and rejected.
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
k AS (SELECT n.*, (n.aqi IS NULL OR n.location_id NOT IN (SELECT id FROM locations WHERE id IS NOT NULL)) AS rejected FROM n),
a AS (SELECT * FROM k WHERE NOT rejected
      QUALIFY row_number() OVER (PARTITION BY location_id, timestamp_utc, pollutant,
        CASE WHEN pollutant IS NULL THEN payload_id END, CASE WHEN pollutant IS NULL THEN record_index END
        ORDER BY payload_id, record_index) = 1),
ins AS (SELECT location_id, count(*) AS n FROM a WHERE NOT EXISTS (SELECT 1 FROM observations o
        WHERE o.location_id = a.location_id AND o.timestamp_utc = CAST(a.timestamp_utc AS TIMESTAMPTZ)
        AND o.pollutant = a.pollutant) GROUP BY 1),
c AS (SELECT location_id, count(*) AS fetched, count(*) FILTER (WHERE rejected) AS rejected FROM k GROUP BY 1)
SELECT c.location_id, CAST(c.fetched AS BIGINT) AS fetched, CAST(coalesce(i.n, 0) AS BIGINT) AS inserted,
       CAST(c.fetched - c.rejected - coalesce(i.n, 0) AS BIGINT) AS duplicates, CAST(c.rejected AS BIGINT) AS rejected
FROM c LEFT JOIN ins i USING (location_id)
