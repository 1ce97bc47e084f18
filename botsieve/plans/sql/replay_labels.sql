-- Valid requests labelled by replaying the per-batch policy: flagged in batch f when over
-- 20 rows of one IP share an anchored bucket; bot rows in batches f .. f + 59.
WITH v AS (
    SELECT *, (epoch_us(received_at) // 10000000)::BIGINT AS batch_id
    FROM web_requests WHERE event_time BETWEEN 0 AND 253402300799
), t AS (
    SELECT *, min(event_time) OVER (PARTITION BY batch_id) AS t0 FROM v
), f AS (
    SELECT DISTINCT ip, batch_id AS fb
    FROM (SELECT batch_id, ip, (event_time - t0) // 10 AS bucket, count(*) AS n FROM t GROUP BY ALL)
    WHERE n > 20
)
SELECT v.ip, v.event_time, v.event_type, v.url, v.received_at, v.batch_id,
       EXISTS (SELECT 1 FROM f WHERE f.ip = v.ip AND f.fb <= v.batch_id AND (v.batch_id - f.fb) * 10 < 600) AS is_bot
FROM v
