-- KPI row of the latest roster batch against all history stored up to it.
WITH b AS (SELECT max(batch_id) AS b FROM roster_sightings),
r AS (SELECT client, count(*) AS n FROM roster_sightings, b WHERE batch_id = b.b GROUP BY client),
h AS (SELECT signal_history.* FROM signal_history, b
      WHERE batch_id <= b.b AND client IS NOT NULL AND time IS NOT NULL AND client IN (SELECT client FROM r)),
prof AS (SELECT client, max(time) - min(time) AS dwell, avg(power) AS avg_power FROM h GROUP BY client),
g AS (SELECT client, max(gap) AS max_gap
      FROM (SELECT client, time - lag(time) OVER (PARTITION BY client ORDER BY time) AS gap
            FROM (SELECT DISTINCT client, time FROM h) d) s
      GROUP BY client),
j AS (SELECT r.n, prof.dwell, prof.avg_power, g.max_gap FROM r LEFT JOIN prof USING (client) LEFT JOIN g USING (client))
SELECT CAST(epoch(now()) AS BIGINT) AS report_time,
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
