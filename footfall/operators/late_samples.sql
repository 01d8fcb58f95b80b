-- Per ingest batch: rows, rows heard on an earlier day, largest lateness in days.
SELECT batch_id, count(*) AS rows,
       count(*) FILTER (WHERE batch_id - floor((time - 1772323200) / 86400) >= 1) AS late_rows,
       CAST(max(batch_id - floor((time - 1772323200) / 86400)) AS BIGINT) AS max_lateness
FROM signal_history GROUP BY batch_id
