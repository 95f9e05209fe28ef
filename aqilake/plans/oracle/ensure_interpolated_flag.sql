-- Every daily row with a null flag read as false.
SELECT location_id, date, max_aqi, mean_aqi, min_aqi, coalesce(is_interpolated, false) AS is_interpolated
FROM daily_aggregates
