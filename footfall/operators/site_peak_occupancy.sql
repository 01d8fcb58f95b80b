-- Devices inside at every moment when one arrives, per gateway and local day.
WITH m AS (SELECT DISTINCT gateway_id, unnest(sniffers) AS sniffer FROM gateways),
d AS (SELECT DISTINCT gateway_id, client, time FROM signal_history JOIN m USING (sniffer)
      WHERE client IS NOT NULL AND time IS NOT NULL),
s AS (SELECT *, coalesce(time - lag(time) OVER (PARTITION BY gateway_id, client ORDER BY time) > 3600, true) AS start FROM d),
n AS (SELECT *, count(*) FILTER (WHERE start) OVER (PARTITION BY gateway_id, client ORDER BY time) AS visit_no FROM s),
v AS (SELECT gateway_id, client, visit_no, min(time) AS begun, max(time) AS ended FROM n GROUP BY ALL),
z AS (SELECT v.*, coalesce(time_zone, 'UTC') AS zone FROM v LEFT JOIN gateway_zones USING (gateway_id)),
e AS (SELECT *, unnest(generate_series(CAST(CAST(timezone(zone, to_timestamp(begun)) AS DATE) AS TIMESTAMP),
                                       CAST(CAST(timezone(zone, to_timestamp(ended)) AS DATE) AS TIMESTAMP), INTERVAL 1 DAY)) AS midnight FROM z),
i AS (SELECT gateway_id, CAST(midnight AS DATE) AS day, greatest(begun, CAST(epoch(timezone(zone, midnight)) AS BIGINT)) AS lo,
             least(ended + 1, CAST(epoch(timezone(zone, midnight + INTERVAL 1 DAY)) AS BIGINT)) AS hi FROM e),
c AS (SELECT DISTINCT gateway_id, day, unnest([lo, hi]) AS second_no FROM i),
k AS (SELECT c.gateway_id, c.day, c.second_no, count(i.lo) AS devices, lead(c.second_no) OVER (PARTITION BY c.gateway_id, c.day ORDER BY c.second_no) - c.second_no AS lasts
      FROM c LEFT JOIN i ON i.gateway_id = c.gateway_id AND i.day = c.day AND i.lo <= c.second_no AND c.second_no < i.hi GROUP BY c.gateway_id, c.day, c.second_no),
t AS (SELECT *, max(devices) OVER (PARTITION BY gateway_id, day) AS most FROM k)
SELECT gateway_id, day, most AS peak_devices, min(second_no) AS peak_start, CAST(sum(lasts) AS BIGINT) AS peak_seconds
FROM t WHERE devices = most GROUP BY ALL
