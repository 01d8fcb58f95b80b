-- Visits per gateway and device, counted on the local day on which they start.
WITH m AS (SELECT DISTINCT gateway_id, unnest(sniffers) AS sniffer FROM gateways),
d AS (SELECT DISTINCT gateway_id, client, time FROM signal_history JOIN m USING (sniffer)
      WHERE client IS NOT NULL AND time IS NOT NULL),
s AS (SELECT *, coalesce(time - lag(time) OVER (PARTITION BY gateway_id, client ORDER BY time) > 3600, true) AS start FROM d),
n AS (SELECT *, count(*) FILTER (WHERE start) OVER (PARTITION BY gateway_id, client ORDER BY time) AS visit_no FROM s),
v AS (SELECT gateway_id, client, visit_no, min(time) AS begun, max(time) - min(time) AS dwell FROM n GROUP BY ALL)
SELECT gateway_id, CAST(timezone(coalesce(time_zone, 'UTC'), to_timestamp(begun)) AS DATE) AS day, count(DISTINCT client) AS visitors,
       count(*) FILTER (WHERE visit_no = 1) AS new_visitors, count(*) AS visits, avg(dwell) AS avg_dwell,
       avg(CAST(dwell <= 120 AS INTEGER)) AS bounce_rate, avg(CAST(dwell >= 1800 AS INTEGER)) AS deep_visit_rate
FROM v LEFT JOIN gateway_zones USING (gateway_id) GROUP BY 1, 2
