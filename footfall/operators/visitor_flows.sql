-- From each visit to the visits of the same device that start soonest after its end.
WITH m AS (SELECT DISTINCT gateway_id, unnest(sniffers) AS sniffer FROM gateways),
d AS (SELECT DISTINCT gateway_id, client, time FROM signal_history JOIN m USING (sniffer)
      WHERE client IS NOT NULL AND time IS NOT NULL),
s AS (SELECT *, coalesce(time - lag(time) OVER (PARTITION BY gateway_id, client ORDER BY time) > 3600, true) AS start FROM d),
n AS (SELECT *, count(*) FILTER (WHERE start) OVER (PARTITION BY gateway_id, client ORDER BY time) AS visit_no FROM s),
v AS (SELECT gateway_id, client, visit_no, min(time) AS begun, max(time) AS ended FROM n GROUP BY ALL),
p AS (SELECT a.client, a.gateway_id AS from_gateway_id, b.gateway_id AS to_gateway_id, b.begun - a.ended AS gap,
             min(b.begun - a.ended) OVER (PARTITION BY a.client, a.gateway_id, a.visit_no) AS soonest
      FROM v a JOIN v b ON a.client = b.client AND b.begun > a.ended)
SELECT from_gateway_id, to_gateway_id, count(*) AS moves, count(DISTINCT client) AS devices,
       count(*) FILTER (WHERE gap <= 86400) AS moves_24h, avg(gap) AS avg_gap
FROM p WHERE gap = soonest GROUP BY ALL
