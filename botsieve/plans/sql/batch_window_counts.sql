-- Counts per 10-second arrival batch, IP and window anchored at the batch's earliest event.
WITH v AS (
    SELECT *, (epoch_us(received_at) // 10000000)::BIGINT AS batch_id
    FROM web_requests
    WHERE event_time BETWEEN 0 AND 253402300799
), t AS (
    SELECT *, min(event_time) OVER (PARTITION BY batch_id) AS t0 FROM v
)
SELECT batch_id,
       ip,
       t0 + 10 * ((event_time - t0) // 10) AS window_start,
       t0 + 10 * ((event_time - t0) // 10) + 10 AS window_end,
       count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE event_type = 'click')::BIGINT AS clicks,
       count(*) FILTER (WHERE event_type IS DISTINCT FROM 'click')::BIGINT AS transitions
FROM t
GROUP BY ALL
