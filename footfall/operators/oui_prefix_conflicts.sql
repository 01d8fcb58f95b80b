-- Vendor-lookup prefixes written several ways or mapped to several vendors.
SELECT upper(regexp_replace(prefix, '[:\-\s.]', '', 'g')) AS prefix, count(*) AS rows,
       count(DISTINCT prefix) AS spellings, count(DISTINCT vendor) AS vendors,
       count(*) FILTER (WHERE vendor IS NULL) AS null_vendors
FROM oui_vendors GROUP BY 1 HAVING count(*) > 1
