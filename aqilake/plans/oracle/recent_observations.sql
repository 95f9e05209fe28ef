-- Stored readings at or after as_of minus two days (an instant), no upper bound.
SELECT id, location_id, timestamp_utc, aqi, category, pollutant
FROM observations
WHERE timestamp_utc >= TIMESTAMPTZ '2026-06-12 12:00:00+00'
