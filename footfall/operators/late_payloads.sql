-- Payloads landed after a fetch more than an hour later had already landed.
WITH ids AS (SELECT payload_id, any_value(gateway_id) AS gateway_id, any_value(fetched_at) AS fetched_at
             FROM payloads GROUP BY payload_id),
w AS (SELECT *, max(epoch_us(fetched_at)) OVER (ORDER BY payload_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM ids)
SELECT payload_id, gateway_id, fetched_at, (before - epoch_us(fetched_at)) / 1000000.0 AS lag_seconds
FROM w WHERE (before - epoch_us(fetched_at)) / 1000000.0 > 3600
