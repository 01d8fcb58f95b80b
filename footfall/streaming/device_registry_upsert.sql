-- The device table after merging every history batch: one row per device.
SELECT client, min(time) AS first_seen, max(time) AS last_seen, count(*) AS samples,
       count(DISTINCT batch_id) AS batches, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM signal_history WHERE client IS NOT NULL GROUP BY client
