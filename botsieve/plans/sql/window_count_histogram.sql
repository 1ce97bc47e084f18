-- Number of (IP, 10-second window) pairs and distinct IPs per exact window count.
WITH w AS (
    SELECT ip, event_time - event_time % 10 AS ws, count(*) AS n
    FROM web_requests WHERE event_time BETWEEN 0 AND 253402300799
    GROUP BY ALL
)
SELECT n::BIGINT AS requests, count(*)::BIGINT AS windows, count(DISTINCT ip)::BIGINT AS ips
FROM w GROUP BY n
