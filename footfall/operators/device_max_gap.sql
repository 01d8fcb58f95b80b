-- Longest step between consecutive distinct sighting times per device.
SELECT client, max(gap) AS max_gap
FROM (SELECT client, time - lag(time) OVER (PARTITION BY client ORDER BY time) AS gap
      FROM (SELECT DISTINCT client, time FROM signal_history WHERE client IS NOT NULL AND time IS NOT NULL) d) g
WHERE gap IS NOT NULL
GROUP BY client
