-- KPI row per UTC fetch day: roster = client elements of the day, history = power elements of days up to it.
WITH v AS (SELECT payload_id, CAST(timezone('UTC', fetched_at) AS DATE) AS batch_day, body FROM payloads
           WHERE body IS NOT NULL AND regexp_matches(body, '\S') AND json_valid(body) AND json_type(body) = 'OBJECT'
             AND json_type(body, '$.client') = 'ARRAY' AND json_type(body, '$.power') = 'ARRAY'),
ec AS (SELECT batch_day, json_extract(body, '$.client[' || i || ']') AS x
       FROM (SELECT batch_day, body, unnest(range(CAST(json_array_length(body, '$.client') AS BIGINT))) AS i FROM v) a),
ep AS (SELECT batch_day, json_extract(body, '$.power[' || i || ']') AS x
       FROM (SELECT batch_day, body, unnest(range(CAST(json_array_length(body, '$.power') AS BIGINT))) AS i FROM v) a),
rc AS (SELECT batch_day, CASE WHEN json_type(x, '$.client') = 'VARCHAR' THEN json_extract_string(x, '$.client') END AS client
       FROM ec WHERE json_type(x) = 'OBJECT'),
hp AS (SELECT batch_day,
              CASE WHEN json_type(x, '$.client') = 'VARCHAR' THEN json_extract_string(x, '$.client') END AS client,
              CASE json_type(x, '$.power') WHEN 'BIGINT' THEN TRY_CAST(json_extract(x, '$.power') AS INTEGER)
                   WHEN 'UBIGINT' THEN TRY_CAST(json_extract(x, '$.power') AS INTEGER)
                   WHEN 'VARCHAR' THEN TRY_CAST(json_extract_string(x, '$.power') AS INTEGER) END AS power,
              CASE json_type(x, '$.time') WHEN 'BIGINT' THEN TRY_CAST(json_extract(x, '$.time') AS BIGINT)
                   WHEN 'UBIGINT' THEN TRY_CAST(json_extract(x, '$.time') AS BIGINT)
                   WHEN 'VARCHAR' THEN TRY_CAST(json_extract_string(x, '$.time') AS BIGINT) END AS time
       FROM ep WHERE json_type(x) = 'OBJECT'),
r AS (SELECT batch_day, client, count(*) AS n FROM rc GROUP BY batch_day, client),
req AS (SELECT DISTINCT batch_day AS b, client FROM r WHERE client IS NOT NULL),
h AS (SELECT * FROM hp WHERE client IS NOT NULL AND time IS NOT NULL),
hx AS (SELECT req.b, h.client, h.time, h.power FROM req JOIN h ON h.client = req.client AND h.batch_day <= req.b),
prof AS (SELECT b, client, max(time) - min(time) AS dwell, avg(power) AS avg_power FROM hx GROUP BY b, client),
g AS (SELECT b, client, max(gap) AS max_gap
      FROM (SELECT b, client, time - lag(time) OVER (PARTITION BY b, client ORDER BY time) AS gap
            FROM (SELECT DISTINCT b, client, time FROM hx) d) s
      GROUP BY b, client),
p AS (SELECT prof.b, prof.client, prof.dwell, prof.avg_power, g.max_gap FROM prof LEFT JOIN g USING (b, client)),
j AS (SELECT r.batch_day, r.n, p.dwell, p.avg_power, p.max_gap
      FROM r LEFT JOIN p ON p.b = r.batch_day AND p.client = r.client)
SELECT batch_day,
       CAST(epoch(now()) AS BIGINT) AS report_time,
       'test' AS tenant,
       CAST(sum(n) AS BIGINT) AS footfall,
       CAST(count(*) FILTER (WHERE dwell IS NOT NULL AND avg_power > -65) AS BIGINT) AS entered,
       coalesce(avg(CASE WHEN max_gap > 3600 THEN max_gap END), -1.0) AS avg_revisit_gap,
       CAST(count(*) FILTER (WHERE max_gap > 3600) AS BIGINT) AS returning_visitors,
       CAST(count(*) FILTER (WHERE dwell IS NOT NULL AND avg_power > -65) - count(*) FILTER (WHERE max_gap > 3600) AS BIGINT) AS new_visitors,
       coalesce(avg(dwell), 0.0) AS avg_dwell,
       CAST(count(*) FILTER (WHERE dwell <= 120) AS BIGINT) AS bounced,
       CAST(count(*) FILTER (WHERE dwell >= 1800) AS BIGINT) AS deep_visits,
       CAST(count(*) FILTER (WHERE max_gap > 3600 AND max_gap <= 129600) AS BIGINT) AS high_activity,
       CAST(count(*) FILTER (WHERE max_gap > 129600 AND max_gap <= 691200) AS BIGINT) AS mid_activity,
       CAST(count(*) FILTER (WHERE max_gap > 691200 AND max_gap <= 2678400) AS BIGINT) AS low_activity,
       CAST(count(*) FILTER (WHERE max_gap > 2678400) AS BIGINT) AS dormant
FROM j
GROUP BY batch_day
