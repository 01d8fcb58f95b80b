-- Devices listed more than once in one roster batch.
SELECT batch_id, client, count(*) AS rows,
       count(*) - count(DISTINCT (sniffer, power, time)) AS exact_copies
FROM roster_sightings WHERE client IS NOT NULL
GROUP BY batch_id, client HAVING count(*) >= 2
