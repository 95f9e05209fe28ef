-- Row counts of three stored tables.
SELECT 'daily_aggregates' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM daily_aggregates
UNION ALL SELECT 'observations', count(*) FROM observations
UNION ALL SELECT 'locations', count(*) FROM locations
