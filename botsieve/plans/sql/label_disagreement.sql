-- IPs whose as-of and per-batch replay bot-row counts differ.
WITH v AS (
    SELECT *, (epoch_us(received_at) // 10000000)::BIGINT AS batch_id
    FROM web_requests WHERE event_time BETWEEN 0 AND 253402300799
), s AS (
    SELECT ip, event_time - event_time % 10 AS ws, event_time, count(*) AS n FROM v GROUP BY ALL
), q AS (
    SELECT ip, event_time AS qt
    FROM (SELECT *, sum(n) OVER (PARTITION BY ip, ws ORDER BY event_time) AS running FROM s)
    WHERE running >= 20
), t AS (
    SELECT *, min(event_time) OVER (PARTITION BY batch_id) AS t0 FROM v
), f AS (
    SELECT DISTINCT ip, batch_id AS fb
    FROM (SELECT batch_id, ip, (event_time - t0) // 10 AS bucket, count(*) AS n FROM t GROUP BY ALL)
    WHERE n > 20
), labelled AS (
    SELECT v.ip,
           EXISTS (SELECT 1 FROM q WHERE q.ip = v.ip AND q.qt <= v.event_time AND v.event_time < q.qt + 600) AS a,
           EXISTS (SELECT 1 FROM f WHERE f.ip = v.ip AND f.fb <= v.batch_id AND (v.batch_id - f.fb) * 10 < 600) AS r
    FROM v
)
SELECT ip, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE a)::BIGINT AS asof_bot_rows,
       count(*) FILTER (WHERE r)::BIGINT AS replay_bot_rows
FROM labelled GROUP BY ip
HAVING count(*) FILTER (WHERE a) <> count(*) FILTER (WHERE r)
