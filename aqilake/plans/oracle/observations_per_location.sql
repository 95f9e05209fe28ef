-- Stored readings per location name.
SELECT l.name, CAST(count(*) AS BIGINT) AS observation_count
FROM observations o JOIN locations l ON o.location_id = l.id GROUP BY 1
