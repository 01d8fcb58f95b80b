-- Seconds from first to last sighting per device.
SELECT client, max(time) - min(time) AS dwell
FROM signal_history WHERE client IS NOT NULL AND time IS NOT NULL
GROUP BY client
