-- Flagged event-time windows with the second their running count first reached 20,
-- their last write and when their registry entry expires.
WITH s AS (
    SELECT ip, event_time - event_time % 10 AS ws, event_time,
           count(*) AS n, count(*) FILTER (WHERE event_type = 'click') AS c
    FROM web_requests
    WHERE event_time BETWEEN 0 AND 253402300799
    GROUP BY ALL
), r AS (
    SELECT *, sum(n) OVER (PARTITION BY ip, ws ORDER BY event_time) AS running FROM s
)
SELECT ip,
       ws AS window_start,
       ws + 10 AS window_end,
       sum(n)::BIGINT AS requests,
       sum(c)::BIGINT AS clicks,
       (sum(n) - sum(c))::BIGINT AS transitions,
       min(event_time) FILTER (WHERE running >= 20) AS flagged_at,
       max(event_time) AS last_write,
       max(event_time) + 600 AS expires_at
FROM r
GROUP BY ip, ws
HAVING sum(n) >= 20
