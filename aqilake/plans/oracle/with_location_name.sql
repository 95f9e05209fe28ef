-- Daily rows of known locations with the name.
SELECT d.location_id, l.name, d.date, d.max_aqi, d.mean_aqi, d.min_aqi, d.is_interpolated
FROM daily_aggregates d JOIN locations l ON d.location_id = l.id
