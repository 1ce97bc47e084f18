-- Anchored windows of one arrival batch with more than 20 requests of one IP, with the stored summary.
WITH v AS (
    SELECT *, (epoch_us(received_at) // 10000000)::BIGINT AS batch_id
    FROM web_requests
    WHERE event_time BETWEEN 0 AND 253402300799
), t AS (
    SELECT *, min(event_time) OVER (PARTITION BY batch_id) AS t0 FROM v
), c AS (
    SELECT batch_id,
           ip,
           t0 + 10 * ((event_time - t0) // 10) AS window_start,
           count(*)::BIGINT AS requests,
           count(*) FILTER (WHERE event_type = 'click')::BIGINT AS clicks,
           count(*) FILTER (WHERE event_type IS DISTINCT FROM 'click')::BIGINT AS transitions
    FROM t
    GROUP BY ALL
    HAVING count(*) > 20
)
SELECT batch_id, ip, window_start, window_end, requests, clicks, transitions,
       printf('{ip: %s, clickRate: %d, transitionsRate: %d, requestsCount: %d}',
              ip, clicks, transitions, requests) AS summary
FROM (SELECT *, window_start + 10 AS window_end FROM c)
