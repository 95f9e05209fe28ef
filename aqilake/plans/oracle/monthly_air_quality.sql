SELECT d.location_id, date_trunc('month', d.date)::DATE AS month, l.name,
       count(*) AS measured_days,
       count(*) FILTER (max_aqi BETWEEN 0 AND 50) AS good_days,
       count(*) FILTER (max_aqi BETWEEN 51 AND 100) AS moderate_days,
       count(*) FILTER (max_aqi BETWEEN 101 AND 150) AS sensitive_days,
       count(*) FILTER (max_aqi BETWEEN 151 AND 200) AS unhealthy_days,
       count(*) FILTER (max_aqi BETWEEN 201 AND 300) AS very_unhealthy_days,
       count(*) FILTER (max_aqi < 0 OR max_aqi > 300) AS hazardous_days,
       avg(max_aqi) AS mean_max_aqi, max(max_aqi) AS worst_aqi,
       arg_min(d.date, -max_aqi * 1000000 + date_diff('day', DATE '2000-01-01', d.date)) AS worst_date
FROM daily_aggregates d JOIN locations l ON l.id = d.location_id
WHERE d.is_interpolated IS NOT TRUE AND max_aqi IS NOT NULL
GROUP BY ALL
