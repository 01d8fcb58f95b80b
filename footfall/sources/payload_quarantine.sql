-- Payload rows whose body cannot be used, with the first reason that applies.
SELECT payload_id, gateway_id, fetched_at, reason FROM (
  SELECT payload_id, gateway_id, fetched_at,
         CASE WHEN body IS NULL OR NOT regexp_matches(body, '\S') THEN 'empty'
              WHEN NOT json_valid(body) THEN 'malformed'
              WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
              WHEN json_extract(body, '$.client') IS NULL OR json_extract(body, '$.power') IS NULL THEN 'missing_array'
              WHEN json_type(body, '$.client') <> 'ARRAY' OR json_type(body, '$.power') <> 'ARRAY' THEN 'not_array'
         END AS reason
  FROM payloads) q
WHERE reason IS NOT NULL
