-- Visits and devices per dwell bucket.
WITH h AS (SELECT * FROM signal_history WHERE client IS NOT NULL AND time IS NOT NULL),
d AS (SELECT DISTINCT client, time FROM h),
s AS (SELECT client, time,
             CASE WHEN lag(time) OVER w IS NULL OR time - lag(time) OVER w > 3600 THEN 1 ELSE 0 END AS start
      FROM d WINDOW w AS (PARTITION BY client ORDER BY time)),
v AS (SELECT client, sum(start) OVER (PARTITION BY client ORDER BY time) AS visit_no, time FROM s),
vis AS (SELECT client, visit_no, max(time) - min(time) AS dwell FROM v GROUP BY client, visit_no),
bk AS (SELECT client, CASE WHEN dwell <= 120 THEN 'bounce' WHEN dwell < 1800 THEN 'short' ELSE 'deep' END AS bucket FROM vis),
labels AS (SELECT * FROM (VALUES ('bounce'), ('short'), ('deep')) t(bucket))
SELECT labels.bucket, CAST(count(bk.client) AS BIGINT) AS visits, CAST(count(DISTINCT bk.client) AS BIGINT) AS devices
FROM labels LEFT JOIN bk USING (bucket) GROUP BY labels.bucket
