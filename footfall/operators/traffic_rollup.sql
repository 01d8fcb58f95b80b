-- Distinct visitors per gateway, tenant and fleet, by local day, week and month.
WITH m AS (SELECT DISTINCT gateway_id, unnest(sniffers) AS sniffer FROM gateways),
d AS (SELECT DISTINCT gateway_id, client, time FROM signal_history JOIN m USING (sniffer)
      WHERE client IS NOT NULL AND time IS NOT NULL),
l AS (SELECT gateway_id, client, CAST(timezone(coalesce(time_zone, 'UTC'), to_timestamp(time)) AS DATE) AS day, lower(trim(tenant)) AS tenant
      FROM d LEFT JOIN gateway_zones USING (gateway_id) JOIN gateways USING (gateway_id)),
u AS (SELECT 'gateway' AS level, CAST(gateway_id AS VARCHAR) AS unit, client, day FROM l
      UNION ALL SELECT 'tenant', tenant, client, day FROM l
      UNION ALL SELECT 'all', 'all', client, day FROM l),
p AS (SELECT *, 'day' AS period, day AS period_start FROM u
      UNION ALL SELECT *, 'week', CAST(date_trunc('week', day) AS DATE) FROM u
      UNION ALL SELECT *, 'month', CAST(date_trunc('month', day) AS DATE) FROM u)
SELECT level, unit, period, period_start, count(DISTINCT client) AS visitors, count(DISTINCT (client, day)) AS visitor_days
FROM p GROUP BY ALL
