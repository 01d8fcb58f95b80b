-- Visits: a new one after more than an hour between consecutive distinct times.
WITH h AS (SELECT * FROM signal_history WHERE client IS NOT NULL AND time IS NOT NULL),
d AS (SELECT DISTINCT client, time FROM h),
s AS (SELECT client, time,
             CASE WHEN lag(time) OVER w IS NULL OR time - lag(time) OVER w > 3600 THEN 1 ELSE 0 END AS start
      FROM d WINDOW w AS (PARTITION BY client ORDER BY time)),
v AS (SELECT client, time, sum(start) OVER (PARTITION BY client ORDER BY time) AS visit_no FROM s)
SELECT h.client, CAST(v.visit_no AS INTEGER) AS visit_no, min(h.time) AS visit_start, max(h.time) AS visit_end,
       max(h.time) - min(h.time) AS dwell, count(*) AS samples, avg(h.power) AS avg_power
FROM h JOIN v USING (client, time) GROUP BY h.client, v.visit_no
