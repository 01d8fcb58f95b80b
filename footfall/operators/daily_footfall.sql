-- Roster rows and distinct devices per UTC day.
SELECT CAST(to_timestamp(time)::DATE AS DATE) AS day, count(*) AS roster_rows, count(DISTINCT client) AS devices
FROM roster_sightings WHERE time IS NOT NULL GROUP BY 1
