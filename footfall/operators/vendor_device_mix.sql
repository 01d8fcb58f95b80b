-- Devices and samples per vendor label via the normalised MAC prefix.
WITH o AS (SELECT upper(regexp_replace(prefix, '[:\-\s.]', '', 'g')) AS prefix, min(upper(trim(vendor))) AS vendor
           FROM oui_vendors WHERE vendor IS NOT NULL GROUP BY 1),
d AS (SELECT upper(regexp_replace(client, '[:\-\s.]', '', 'g')) AS device, count(*) AS n
      FROM signal_history WHERE client IS NOT NULL GROUP BY 1)
SELECT o.vendor, count(*) AS devices, CAST(sum(d.n) AS BIGINT) AS samples
FROM d LEFT JOIN o ON substr(d.device, 1, 6) = o.prefix GROUP BY o.vendor
