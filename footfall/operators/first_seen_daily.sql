-- New devices per UTC day of their first sighting, and the running total.
WITH f AS (SELECT client, min(time) AS t FROM signal_history WHERE client IS NOT NULL AND time IS NOT NULL GROUP BY client),
d AS (SELECT CAST(to_timestamp(t)::DATE AS DATE) AS day, count(*) AS new_devices FROM f GROUP BY 1)
SELECT day, new_devices, CAST(sum(new_devices) OVER (ORDER BY day) AS BIGINT) AS cumulative_devices FROM d
