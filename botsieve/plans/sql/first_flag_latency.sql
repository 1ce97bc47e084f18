-- Per IP with a qualifying request: first request, first qualification, the time between
-- and the valid requests before it.
WITH v AS (
    SELECT * FROM web_requests WHERE event_time BETWEEN 0 AND 253402300799
), s AS (
    SELECT ip, event_time - event_time % 10 AS ws, event_time, count(*) AS n FROM v GROUP BY ALL
), q AS (
    SELECT ip, min(event_time) AS first_qualified
    FROM (SELECT *, sum(n) OVER (PARTITION BY ip, ws ORDER BY event_time) AS running FROM s)
    WHERE running >= 20
    GROUP BY ip
)
SELECT q.ip,
       min(v.event_time) AS first_seen,
       q.first_qualified,
       q.first_qualified - min(v.event_time) AS latency_seconds,
       count(*) FILTER (WHERE v.event_time < q.first_qualified)::BIGINT AS requests_before
FROM q JOIN v ON v.ip = q.ip
GROUP BY q.ip, q.first_qualified
