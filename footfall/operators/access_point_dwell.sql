-- Seconds from each association to the next later one of its visit, or to the end of the visit.
WITH d AS (SELECT DISTINCT client, time FROM signal_history WHERE client IS NOT NULL AND time IS NOT NULL),
s AS (SELECT *, coalesce(time - lag(time) OVER (PARTITION BY client ORDER BY time) > 3600, true) AS start FROM d),
n AS (SELECT *, count(*) FILTER (WHERE start) OVER (PARTITION BY client ORDER BY time) AS visit_no FROM s),
v AS (SELECT client, visit_no, min(time) AS lo, max(time) AS hi FROM n GROUP BY ALL),
a AS (SELECT DISTINCT c.client, lower(access_point) AS access_point, time, visit_no, hi
      FROM ap_connections c JOIN v ON v.client = c.client AND c.time BETWEEN lo AND hi WHERE access_point IS NOT NULL),
t AS (SELECT client, visit_no, time, lead(time) OVER (PARTITION BY client, visit_no ORDER BY time) AS later
      FROM (SELECT DISTINCT client, visit_no, time FROM a))
SELECT client, access_point, count(DISTINCT visit_no) AS visits, CAST(sum(coalesce(later, hi) - time) AS BIGINT) AS dwell
FROM a JOIN t USING (client, visit_no, time) GROUP BY client, access_point
