-- Per payload row: usable envelope or not, and both array lengths when usable.
WITH p AS (SELECT payload_id, body,
                  CASE WHEN body IS NULL OR NOT regexp_matches(body, '\S') THEN false
                       WHEN NOT json_valid(body) THEN false
                       WHEN json_type(body) <> 'OBJECT' THEN false
                       WHEN json_type(body, '$.client') IS DISTINCT FROM 'ARRAY' THEN false
                       WHEN json_type(body, '$.power') IS DISTINCT FROM 'ARRAY' THEN false
                       ELSE true END AS valid
           FROM payloads)
SELECT payload_id, valid,
       CASE WHEN valid THEN CAST(json_array_length(body, '$.client') AS INTEGER) END AS n_client,
       CASE WHEN valid THEN CAST(json_array_length(body, '$.power') AS INTEGER) END AS n_power
FROM p
