-- Legacy rank of the latest roster batch's devices. The legacy report joined each roster row to the
-- device's history and counted, for every joined row, the joined rows at or before its time; with n(t)
-- joined rows at time t that count is n(t) times the running total of n.
WITH b AS (SELECT max(batch_id) AS b FROM roster_sightings),
r AS (SELECT client FROM roster_sightings, b WHERE batch_id = b.b AND client IS NOT NULL),
h AS (SELECT signal_history.* FROM signal_history, b WHERE batch_id <= b.b AND time IS NOT NULL AND client IS NOT NULL),
j AS (SELECT h.client, h.time FROM r JOIN h ON r.client = h.client),
per_t AS (SELECT client, time, count(*) AS n FROM j GROUP BY client, time)
SELECT client, time, CAST(n * sum(n) OVER (PARTITION BY client ORDER BY time) AS BIGINT) AS row_num
FROM per_t
