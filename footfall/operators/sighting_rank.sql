-- Dense position of each distinct sighting time per device.
SELECT client, time, CAST(row_number() OVER (PARTITION BY client ORDER BY time) AS BIGINT) AS row_num
FROM (SELECT DISTINCT client, time FROM signal_history WHERE client IS NOT NULL AND time IS NOT NULL) d
