-- Step from the previous distinct sighting time.
SELECT client, time, gap
FROM (SELECT client, time, time - lag(time) OVER (PARTITION BY client ORDER BY time) AS gap
      FROM (SELECT DISTINCT client, time FROM signal_history WHERE client IS NOT NULL AND time IS NOT NULL) d) g
WHERE gap IS NOT NULL
