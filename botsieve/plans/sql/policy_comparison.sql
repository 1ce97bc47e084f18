-- Per IP flagged by either policy: flagged event-time windows and flagged (batch, window) pairs.
WITH v AS (
    SELECT *, (epoch_us(received_at) // 10000000)::BIGINT AS batch_id
    FROM web_requests WHERE event_time BETWEEN 0 AND 253402300799
), et AS (
    SELECT ip, count(*) AS n FROM (
        SELECT ip, event_time - event_time % 10 AS ws FROM v GROUP BY ALL HAVING count(*) >= 20
    ) GROUP BY ip
), t AS (
    SELECT *, min(event_time) OVER (PARTITION BY batch_id) AS t0 FROM v
), pb AS (
    SELECT ip, count(*) AS n FROM (
        SELECT batch_id, ip, (event_time - t0) // 10 AS b FROM t GROUP BY ALL HAVING count(*) > 20
    ) GROUP BY ip
)
SELECT coalesce(et.ip, pb.ip) AS ip,
       coalesce(et.n, 0)::BIGINT AS event_time_windows,
       coalesce(pb.n, 0)::BIGINT AS per_batch_windows
FROM et FULL JOIN pb ON et.ip = pb.ip
