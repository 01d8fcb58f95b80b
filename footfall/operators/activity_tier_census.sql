-- Devices ever heard per activity tier of their longest absence.
WITH d AS (SELECT DISTINCT client, time FROM signal_history WHERE client IS NOT NULL AND time IS NOT NULL),
g AS (SELECT client, max(gap) AS max_gap
      FROM (SELECT client, time - lag(time) OVER (PARTITION BY client ORDER BY time) AS gap FROM d) s
      GROUP BY client),
t AS (SELECT CASE WHEN max_gap IS NULL OR max_gap <= 3600 THEN 'none' WHEN max_gap <= 129600 THEN 'high'
                  WHEN max_gap <= 691200 THEN 'mid' WHEN max_gap <= 2678400 THEN 'low' ELSE 'dormant' END AS tier
      FROM g),
labels AS (SELECT * FROM (VALUES ('none'), ('high'), ('mid'), ('low'), ('dormant')) v(tier))
SELECT labels.tier, CAST(count(t.tier) AS BIGINT) AS devices FROM labels LEFT JOIN t USING (tier) GROUP BY labels.tier
