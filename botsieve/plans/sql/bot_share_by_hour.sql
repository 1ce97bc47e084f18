-- Per hour of event time: requests, as-of bot requests, their share, IPs and bot IPs.
WITH v AS (
    SELECT * FROM web_requests WHERE event_time BETWEEN 0 AND 253402300799
), s AS (
    SELECT ip, event_time - event_time % 10 AS ws, event_time, count(*) AS n FROM v GROUP BY ALL
), q AS (
    SELECT ip, event_time AS qt
    FROM (SELECT *, sum(n) OVER (PARTITION BY ip, ws ORDER BY event_time) AS running FROM s)
    WHERE running >= 20
), labelled AS (
    SELECT v.ip, v.event_time,
           EXISTS (SELECT 1 FROM q WHERE q.ip = v.ip AND q.qt <= v.event_time AND v.event_time < q.qt + 600) AS is_bot
    FROM v
)
SELECT event_time - event_time % 3600 AS hour_start,
       count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE is_bot)::BIGINT AS bot_requests,
       count(*) FILTER (WHERE is_bot) / count(*) AS bot_share,
       count(DISTINCT ip)::BIGINT AS ips,
       count(DISTINCT ip) FILTER (WHERE is_bot)::BIGINT AS bot_ips
FROM labelled GROUP BY 1
