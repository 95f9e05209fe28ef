-- Every forecast at each location's greatest target date, with the stored name.
SELECT f.location_id, l.name AS location_name, f.target_date, f.forecast_aqi, f.model_name
FROM forecasts f JOIN locations l ON f.location_id = l.id
QUALIFY rank() OVER (PARTITION BY f.location_id ORDER BY f.target_date DESC) = 1
