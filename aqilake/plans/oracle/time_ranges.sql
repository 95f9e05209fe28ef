-- Earliest and latest reading and daily date.
SELECT (SELECT min(timestamp_utc) FROM observations) AS earliest_reading,
       (SELECT max(timestamp_utc) FROM observations) AS latest_reading,
       (SELECT min(date) FROM daily_aggregates) AS earliest_date,
       (SELECT max(date) FROM daily_aggregates) AS latest_date
