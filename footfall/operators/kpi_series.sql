-- KPI row per roster batch against history stored up to that batch (brute force, one copy of history per batch).
WITH r AS (SELECT batch_id, client, count(*) AS n FROM roster_sightings GROUP BY batch_id, client),
req AS (SELECT DISTINCT batch_id AS b, client FROM r WHERE client IS NOT NULL),
h AS (SELECT * FROM signal_history WHERE client IS NOT NULL AND time IS NOT NULL),
hx AS (SELECT req.b, h.client, h.time, h.power FROM req JOIN h ON h.client = req.client AND h.batch_id <= req.b),
prof AS (SELECT b, client, max(time) - min(time) AS dwell, avg(power) AS avg_power FROM hx GROUP BY b, client),
dt AS (SELECT DISTINCT b, client, time FROM hx),
g AS (SELECT b, client, max(gap) AS max_gap
      FROM (SELECT b, client, time - lag(time) OVER (PARTITION BY b, client ORDER BY time) AS gap FROM dt) s
      GROUP BY b, client),
p AS (SELECT prof.b, prof.client, prof.dwell, prof.avg_power, g.max_gap FROM prof LEFT JOIN g USING (b, client)),
j AS (SELECT r.batch_id, r.n, p.dwell, p.avg_power, p.max_gap
      FROM r LEFT JOIN p ON p.b = r.batch_id AND p.client = r.client)
SELECT batch_id,
       CAST(epoch(now()) AS BIGINT) AS report_time,
       'test' AS tenant,
       CAST(sum(n) AS BIGINT) AS footfall,
       CAST(count(*) FILTER (WHERE dwell IS NOT NULL AND avg_power > -65) AS BIGINT) AS entered,
       coalesce(avg(CASE WHEN max_gap > 3600 THEN max_gap END), -1.0) AS avg_revisit_gap,
       CAST(count(*) FILTER (WHERE max_gap > 3600) AS BIGINT) AS returning_visitors,
       CAST(count(*) FILTER (WHERE dwell IS NOT NULL AND avg_power > -65) - count(*) FILTER (WHERE max_gap > 3600) AS BIGINT) AS new_visitors,
       coalesce(avg(dwell), 0.0) AS avg_dwell,
       CAST(count(*) FILTER (WHERE dwell <= 120) AS BIGINT) AS bounced,
       CAST(count(*) FILTER (WHERE dwell >= 1800) AS BIGINT) AS deep_visits,
       CAST(count(*) FILTER (WHERE max_gap > 3600 AND max_gap <= 129600) AS BIGINT) AS high_activity,
       CAST(count(*) FILTER (WHERE max_gap > 129600 AND max_gap <= 691200) AS BIGINT) AS mid_activity,
       CAST(count(*) FILTER (WHERE max_gap > 691200 AND max_gap <= 2678400) AS BIGINT) AS low_activity,
       CAST(count(*) FILTER (WHERE max_gap > 2678400) AS BIGINT) AS dormant
FROM j
GROUP BY batch_id
