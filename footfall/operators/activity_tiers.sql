-- Returning devices of the latest roster batch by activity tier.
WITH b AS (SELECT max(batch_id) AS b FROM roster_sightings),
r AS (SELECT client, count(*) AS roster_rows FROM roster_sightings, b
      WHERE batch_id = b.b AND client IS NOT NULL GROUP BY client),
h AS (SELECT signal_history.* FROM signal_history, b
      WHERE batch_id <= b.b AND client IS NOT NULL AND time IS NOT NULL AND client IN (SELECT client FROM r)),
prof AS (SELECT client, max(time) - min(time) AS dwell, avg(power) AS avg_power FROM h GROUP BY client),
g AS (SELECT client, max(gap) AS max_gap
      FROM (SELECT client, time - lag(time) OVER (PARTITION BY client ORDER BY time) AS gap
            FROM (SELECT DISTINCT client, time FROM h) d) s
      GROUP BY client),
p AS (SELECT prof.client, r.roster_rows, prof.dwell, prof.avg_power, g.max_gap
      FROM prof JOIN r USING (client) LEFT JOIN g USING (client))
SELECT client, max_gap, CASE WHEN max_gap <= 129600 THEN 'high' WHEN max_gap <= 691200 THEN 'mid'
            WHEN max_gap <= 2678400 THEN 'low' ELSE 'dormant' END AS tier FROM p WHERE max_gap > 3600
