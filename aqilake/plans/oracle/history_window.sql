-- Named daily rows within 60 days of the newest named date.
WITH n AS (SELECT d.*, l.name FROM daily_aggregates d JOIN locations l ON d.location_id = l.id),
h AS (SELECT * FROM n WHERE date >= (SELECT max(date) - 60 FROM n))
SELECT location_id, name, date, max_aqi, mean_aqi, min_aqi, is_interpolated FROM h
