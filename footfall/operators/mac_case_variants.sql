-- MACs stored under more than one letter case.
WITH s AS (SELECT client, 1 AS h, 0 AS r FROM signal_history WHERE client IS NOT NULL
           UNION ALL SELECT client, 0, 1 FROM roster_sightings WHERE client IS NOT NULL)
SELECT upper(client) AS mac, count(DISTINCT client) AS spellings,
       CAST(sum(h) AS BIGINT) AS history_rows, CAST(sum(r) AS BIGINT) AS roster_rows
FROM s GROUP BY upper(client) HAVING count(DISTINCT client) >= 2
