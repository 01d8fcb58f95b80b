-- One profile per device over all stored history.
WITH h AS (SELECT * FROM signal_history WHERE client IS NOT NULL AND time IS NOT NULL),
dt AS (SELECT DISTINCT client, time FROM h),
g AS (SELECT client, max(gap) AS max_gap
      FROM (SELECT client, time - lag(time) OVER (PARTITION BY client ORDER BY time) AS gap FROM dt) s
      GROUP BY client)
SELECT client, count(*) AS samples, min(time) AS first_time, max(time) AS last_time,
       max(time) - min(time) AS dwell, avg(power) AS avg_power, g.max_gap
FROM h LEFT JOIN g USING (client)
GROUP BY client, g.max_gap
