-- History-window maxima labelled real or estimated.
WITH n AS (SELECT d.*, l.name FROM daily_aggregates d JOIN locations l ON d.location_id = l.id),
h AS (SELECT * FROM n WHERE date >= (SELECT max(date) - 60 FROM n))
SELECT location_id, name, date, CASE WHEN is_interpolated THEN 'estimated' ELSE 'real' END AS series, max_aqi FROM h
