-- History window by name ascending, then date descending.
WITH n AS (SELECT d.*, l.name FROM daily_aggregates d JOIN locations l ON d.location_id = l.id),
h AS (SELECT * FROM n WHERE date >= (SELECT max(date) - 60 FROM n))
SELECT name, location_id, date, max_aqi, mean_aqi, min_aqi, is_interpolated FROM h ORDER BY name, date DESC
