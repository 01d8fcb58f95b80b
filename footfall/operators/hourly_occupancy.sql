-- Samples and distinct devices per gateway and UTC hour.
WITH m AS (SELECT DISTINCT gateway_id, unnest(sniffers) AS sniffer FROM gateways)
SELECT m.gateway_id, to_timestamp(floor(h.time / 3600) * 3600) AS hour, count(*) AS samples,
       count(DISTINCT h.client) AS devices
FROM signal_history h JOIN m USING (sniffer) WHERE h.time IS NOT NULL GROUP BY 1, 2
