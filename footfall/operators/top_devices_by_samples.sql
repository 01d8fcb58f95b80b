-- The twenty most heard devices and their share of all rows.
WITH c AS (SELECT client, count(*) AS samples FROM signal_history WHERE client IS NOT NULL GROUP BY client),
n AS (SELECT count(*) AS total FROM signal_history)
SELECT CAST(row_number() OVER (ORDER BY samples DESC, client) AS INTEGER) AS rank, client, samples,
       samples / n.total AS share
FROM c, n ORDER BY samples DESC, client LIMIT 20
