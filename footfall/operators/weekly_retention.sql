-- Devices heard again by a tenant in the weeks after the week it first heard them.
WITH m AS (SELECT DISTINCT lower(regexp_replace(tenant, '^\s+|\s+$', '', 'g')) AS tenant, unnest(sniffers) AS sniffer FROM gateways),
w AS (SELECT DISTINCT tenant, client, CAST(date_trunc('week', make_timestamp(time * 1000000)) AS DATE) AS week
      FROM signal_history JOIN m USING (sniffer) WHERE client IS NOT NULL AND time IS NOT NULL),
c AS (SELECT *, min(week) OVER (PARTITION BY tenant, client) AS cohort_week FROM w),
n AS (SELECT tenant, cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS devices FROM c GROUP BY ALL)
SELECT *, max(devices) FILTER (WHERE weeks_later = 0) OVER (PARTITION BY tenant, cohort_week) AS cohort_devices,
       devices / max(devices) FILTER (WHERE weeks_later = 0) OVER (PARTITION BY tenant, cohort_week) AS retention
FROM n
