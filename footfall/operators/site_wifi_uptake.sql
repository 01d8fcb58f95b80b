-- Distinct devices heard per gateway and local day, and those with an association there that day.
WITH m AS (SELECT DISTINCT gateway_id, unnest(sniffers) AS sniffer FROM gateways),
heard AS (SELECT DISTINCT gateway_id, CAST(timezone(coalesce(time_zone, 'UTC'), to_timestamp(time)) AS DATE) AS day, client
          FROM signal_history JOIN m USING (sniffer) LEFT JOIN gateway_zones USING (gateway_id)
          WHERE client IS NOT NULL AND time IS NOT NULL),
joined AS (SELECT DISTINCT a.gateway_id, CAST(timezone(coalesce(time_zone, 'UTC'), to_timestamp(time)) AS DATE) AS day, client, true AS yes
           FROM ap_connections c JOIN access_points a ON lower(a.access_point) = lower(c.access_point)
           LEFT JOIN gateway_zones z ON z.gateway_id = a.gateway_id)
SELECT gateway_id, day, count(*) AS visitors, count(yes) AS joined, count(yes) / count(*) AS uptake
FROM heard LEFT JOIN joined USING (gateway_id, day, client) GROUP BY gateway_id, day
