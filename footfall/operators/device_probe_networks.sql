-- Named networks per device, with the number of networks of the device.
WITH p AS (SELECT client, network, time FROM probe_networks UNION ALL SELECT client, network, time FROM sniffer_probes)
SELECT client, network, count(*) AS probes, min(time) AS first_time, max(time) AS last_time,
       count(*) OVER (PARTITION BY client) AS device_networks
FROM p WHERE client IS NOT NULL AND network <> '' GROUP BY client, network
