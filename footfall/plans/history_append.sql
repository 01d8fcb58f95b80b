-- Signal samples of every usable landed body, stored once per sample under its daily ingest batch.
SELECT sniffer, client, power, time, batch_id FROM (
WITH v AS (SELECT payload_id, CAST(floor((epoch(fetched_at) - 1772323200) / 86400) AS BIGINT) AS batch_id, body FROM payloads
           WHERE body IS NOT NULL AND regexp_matches(body, '\S') AND json_valid(body) AND json_type(body) = 'OBJECT'
             AND json_type(body, '$.client') = 'ARRAY' AND json_type(body, '$.power') = 'ARRAY'),
e AS (SELECT payload_id, batch_id, unnest(range(CAST(json_array_length(body, '$.power') AS BIGINT))) AS i, body FROM v),
el AS (SELECT payload_id, batch_id, i, json_extract(body, '$.power[' || i || ']') AS x FROM e)
SELECT CAST(i AS INTEGER) AS element_no, batch_id,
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
FROM el WHERE json_type(x) = 'OBJECT'
) s
