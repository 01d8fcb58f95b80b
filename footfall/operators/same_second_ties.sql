-- Device seconds with more than one stored sample.
SELECT client, time, count(*) AS samples, count(DISTINCT sniffer) AS sniffers,
       min(power) AS min_power, max(power) AS max_power
FROM signal_history WHERE client IS NOT NULL AND time IS NOT NULL
GROUP BY client, time HAVING count(*) >= 2
