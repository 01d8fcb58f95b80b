-- Per sniffer: volume, devices, unreadable signal values and active range.
WITH m AS (SELECT sniffer, min(gateway_id) AS gateway_id
           FROM (SELECT gateway_id, unnest(sniffers) AS sniffer FROM gateways) x GROUP BY sniffer)
SELECT h.sniffer, m.gateway_id, count(*) AS samples, count(DISTINCT h.client) AS devices,
       count(*) FILTER (WHERE h.power IS NULL) AS null_power, count(*) FILTER (WHERE h.power = -127) AS sentinel_power,
       min(h.time) AS first_time, max(h.time) AS last_time,
       count(*) FILTER (WHERE regexp_matches(h.client, '[a-f]')) AS lower_case_rows
FROM signal_history h LEFT JOIN m USING (sniffer) GROUP BY h.sniffer, m.gateway_id
