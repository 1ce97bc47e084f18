-- Valid requests labelled true when their IP had a qualifying request (running window
-- count reaching 20) at q with q <= event_time < q + 600.
WITH v AS (
    SELECT * FROM web_requests WHERE event_time BETWEEN 0 AND 253402300799
), s AS (
    SELECT ip, event_time - event_time % 10 AS ws, event_time, count(*) AS n
    FROM v GROUP BY ALL
), q AS (
    SELECT ip, event_time AS qt
    FROM (SELECT *, sum(n) OVER (PARTITION BY ip, ws ORDER BY event_time) AS running FROM s)
    WHERE running >= 20
)
SELECT v.ip, v.event_time, v.event_type, v.url, v.received_at,
       EXISTS (SELECT 1 FROM q WHERE q.ip = v.ip AND q.qt <= v.event_time AND v.event_time < q.qt + 600) AS is_bot
FROM v
