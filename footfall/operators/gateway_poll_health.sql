-- Per gateway: bodies landed, usable, set aside, fetch range and longest silence between distinct fetches.
WITH p AS (SELECT gateway_id, fetched_at,
                  CASE WHEN body IS NULL OR NOT regexp_matches(body, '\S') THEN false
                       WHEN NOT json_valid(body) THEN false
                       WHEN json_type(body) <> 'OBJECT' THEN false
                       WHEN json_type(body, '$.client') IS DISTINCT FROM 'ARRAY' THEN false
                       WHEN json_type(body, '$.power') IS DISTINCT FROM 'ARRAY' THEN false
                       ELSE true END AS ok
           FROM payloads),
c AS (SELECT gateway_id, count(*) AS n, count(*) FILTER (WHERE ok) AS v, min(fetched_at) AS f, max(fetched_at) AS l
      FROM p GROUP BY gateway_id),
d AS (SELECT DISTINCT gateway_id, epoch_us(fetched_at) AS us FROM payloads),
s AS (SELECT gateway_id, max(us - prev) / 1000000.0 AS silence
      FROM (SELECT gateway_id, us, lag(us) OVER (PARTITION BY gateway_id ORDER BY us) AS prev FROM d) x
      GROUP BY gateway_id)
SELECT g.gateway_id, g.poll_seconds, CAST(coalesce(c.n, 0) AS BIGINT) AS payload_rows,
       CAST(coalesce(c.v, 0) AS BIGINT) AS valid_rows, CAST(coalesce(c.n, 0) - coalesce(c.v, 0) AS BIGINT) AS set_aside,
       c.f AS first_fetched_at, c.l AS last_fetched_at, s.silence AS max_silence_seconds
FROM gateways g LEFT JOIN c USING (gateway_id) LEFT JOIN s USING (gateway_id)
