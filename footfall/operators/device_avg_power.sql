-- Plain mean signal per device over every stored sample.
SELECT client, avg(power) AS avg_power FROM signal_history WHERE client IS NOT NULL GROUP BY client
