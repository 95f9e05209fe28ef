-- Daily rows that are not estimates (null flag counts as real).
SELECT location_id, date, max_aqi, mean_aqi, min_aqi
FROM daily_aggregates WHERE NOT coalesce(is_interpolated, false)
