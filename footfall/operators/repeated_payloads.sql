-- Bodies held by at least two distinct payload ids.
SELECT body, count(DISTINCT payload_id) AS copies, count(*) AS rows, count(DISTINCT gateway_id) AS gateways,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM payloads WHERE body IS NOT NULL AND regexp_matches(body, '\S')
GROUP BY body HAVING count(DISTINCT payload_id) >= 2
