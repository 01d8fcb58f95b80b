-- Per feed: object elements of usable bodies and fields NULL after conversion.
WITH v AS (SELECT payload_id, body FROM payloads
           WHERE body IS NOT NULL AND regexp_matches(body, '\S') AND json_valid(body) AND json_type(body) = 'OBJECT'
             AND json_type(body, '$.client') = 'ARRAY' AND json_type(body, '$.power') = 'ARRAY'),
e AS (SELECT 'client' AS feed, json_extract(body, '$.client[' || i || ']') AS x
      FROM (SELECT body, unnest(range(CAST(json_array_length(body, '$.client') AS BIGINT))) AS i FROM v) a
      UNION ALL
      SELECT 'power', json_extract(body, '$.power[' || i || ']')
      FROM (SELECT body, unnest(range(CAST(json_array_length(body, '$.power') AS BIGINT))) AS i FROM v) b),
t AS (SELECT feed,
             CASE json_type(x, '$.sniffer') WHEN 'BIGINT' THEN TRY_CAST(json_extract(x, '$.sniffer') AS INTEGER)
                  WHEN 'UBIGINT' THEN TRY_CAST(json_extract(x, '$.sniffer') AS INTEGER)
                  WHEN 'VARCHAR' THEN TRY_CAST(json_extract_string(x, '$.sniffer') AS INTEGER) END AS sniffer,
             CASE WHEN json_type(x, '$.client') = 'VARCHAR' THEN json_extract_string(x, '$.client') END AS client,
             CASE json_type(x, '$.power') WHEN 'BIGINT' THEN TRY_CAST(json_extract(x, '$.power') AS INTEGER)
                  WHEN 'UBIGINT' THEN TRY_CAST(json_extract(x, '$.power') AS INTEGER)
                  WHEN 'VARCHAR' THEN TRY_CAST(json_extract_string(x, '$.power') AS INTEGER) END AS power,
             CASE json_type(x, '$.time') WHEN 'BIGINT' THEN TRY_CAST(json_extract(x, '$.time') AS BIGINT)
                  WHEN 'UBIGINT' THEN TRY_CAST(json_extract(x, '$.time') AS BIGINT)
                  WHEN 'VARCHAR' THEN TRY_CAST(json_extract_string(x, '$.time') AS BIGINT) END AS time
      FROM e WHERE json_type(x) = 'OBJECT'),
feeds AS (SELECT * FROM (VALUES ('client'), ('power')) f(feed))
SELECT feeds.feed, count(t.feed) AS elements,
       count(*) FILTER (WHERE t.feed IS NOT NULL AND t.sniffer IS NULL) AS null_sniffer,
       count(*) FILTER (WHERE t.feed IS NOT NULL AND t.client IS NULL) AS null_client,
       count(*) FILTER (WHERE t.feed IS NOT NULL AND t.power IS NULL) AS null_power,
       count(*) FILTER (WHERE t.feed IS NOT NULL AND t.time IS NULL) AS null_time
FROM feeds LEFT JOIN t USING (feed) GROUP BY feeds.feed
