-- Samples stored more than once.
SELECT sniffer, client, power, time, count(*) AS copies, count(DISTINCT batch_id) AS batches,
       min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM signal_history GROUP BY sniffer, client, power, time HAVING count(*) >= 2
