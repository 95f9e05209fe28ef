-- Stored readings per location name and pollutant.
SELECT l.name, o.pollutant, CAST(count(*) AS BIGINT) AS count
FROM observations o JOIN locations l ON o.location_id = l.id GROUP BY 1, 2
