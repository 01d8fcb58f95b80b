-- Roster devices of each batch unknown to history stored up to that batch.
SELECT r.batch_id, r.client, count(*) AS roster_rows
FROM roster_sightings r
WHERE r.client IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM signal_history h
                  WHERE h.client = r.client AND h.batch_id <= r.batch_id AND h.time IS NOT NULL)
GROUP BY r.batch_id, r.client
