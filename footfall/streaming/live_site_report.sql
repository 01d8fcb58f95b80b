-- Per gateway and UTC fetch day with a usable body: bodies, devices listed, samples, and listed devices with a mean signal above -65.
WITH v AS (SELECT row_number() OVER () AS n, gateway_id, CAST(timezone('UTC', fetched_at) AS DATE) AS day, fetched_at, body FROM payloads
           WHERE body IS NOT NULL AND regexp_matches(body, '\S') AND json_valid(body) AND json_type(body) = 'OBJECT'
             AND json_type(body, '$.client') = 'ARRAY' AND json_type(body, '$.power') = 'ARRAY'),
c AS (SELECT gateway_id, day, unnest(CAST(json_extract(body, '$.client') AS JSON[])) AS x FROM v),
p AS (SELECT gateway_id, day, unnest(CAST(json_extract(body, '$.power') AS JSON[])) AS x FROM v),
listed AS (SELECT DISTINCT gateway_id, day, json_extract_string(x, '$.client') AS client FROM c
           WHERE json_type(x) = 'OBJECT' AND json_type(x, '$.client') = 'VARCHAR'),
heard AS (SELECT gateway_id, day, CASE WHEN json_type(x, '$.client') = 'VARCHAR' THEN json_extract_string(x, '$.client') END AS client,
                 CASE WHEN json_type(x, '$.power') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
                      THEN TRY_CAST(json_extract_string(x, '$.power') AS INTEGER) END AS power
          FROM p WHERE json_type(x) = 'OBJECT'),
means AS (SELECT gateway_id, day, client, avg(power) AS mean FROM heard WHERE client IS NOT NULL GROUP BY ALL),
devices AS (SELECT gateway_id, day, count(*) AS devices, count(*) FILTER (mean > -65) AS entered
            FROM listed LEFT JOIN means USING (gateway_id, day, client) GROUP BY ALL),
samples AS (SELECT gateway_id, day, count(*) AS samples FROM heard GROUP BY ALL),
bodies AS (SELECT gateway_id, day, count(*) AS bodies, max(fetched_at) AS last_fetched_at FROM v GROUP BY ALL)
SELECT gateway_id, day, bodies, coalesce(devices, 0) AS devices, coalesce(samples, 0) AS samples,
       coalesce(entered, 0) AS entered, last_fetched_at
FROM bodies LEFT JOIN devices USING (gateway_id, day) LEFT JOIN samples USING (gateway_id, day)
