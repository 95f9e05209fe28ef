-- Sorted parameter codes of each known location's mapped pollutants.
SELECT l.id AS location_id,
       list_sort(list(DISTINCT CASE o.pollutant WHEN 'PM2.5' THEN '88101' WHEN 'O3' THEN '44201' END)
                 FILTER (WHERE o.pollutant IN ('PM2.5', 'O3'))) AS param_codes
FROM observations o JOIN locations l ON o.location_id = l.id
WHERE o.pollutant IN ('PM2.5', 'O3')
GROUP BY 1
