-- Distinct pollutants of each known location.
SELECT DISTINCT l.id, l.name, o.pollutant
FROM observations o JOIN locations l ON o.location_id = l.id
