-- Rows, bot rows and bot IPs under each labelling policy, side by side.
SELECT 'label_snapshot' AS policy, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE is_bot)::BIGINT AS bot_rows,
       count(DISTINCT ip) FILTER (WHERE is_bot)::BIGINT AS bot_ips
FROM (
    WITH fw AS (
        SELECT ip, epoch_us(written_at) // 1000000 AS f FROM flag_writes
    ), c AS (
        SELECT max(f) AS clock FROM fw
    ), live AS (
        SELECT ip FROM fw, c WHERE f <= clock GROUP BY ip, clock HAVING clock < max(f) + 600
    )
    SELECT ip, event_time, event_type, url, received_at,
           coalesce(ip IN (SELECT ip FROM live), false) AS is_bot
    FROM web_requests
) AS label_snapshot
UNION ALL
SELECT 'label_by_hash_registry' AS policy, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE is_bot)::BIGINT AS bot_rows,
       count(DISTINCT ip) FILTER (WHERE is_bot)::BIGINT AS bot_ips
FROM (
    WITH hw AS (
        SELECT field, epoch_us(written_at) // 1000000 AS t FROM hash_writes
    ), c AS (
        SELECT max(t) AS clock FROM hw
    ), d AS (
        SELECT t, lag(t) OVER (ORDER BY t) AS prev FROM (SELECT DISTINCT t FROM hw, c WHERE t <= clock)
    ), r AS (
        SELECT t, max(CASE WHEN prev IS NULL OR t - prev >= 600 THEN t END)
                  OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start
        FROM d
    ), cur AS (
        SELECT r.run_start, r.t AS last_t FROM r WHERE r.t = (SELECT max(t) FROM r)
    ), live AS (
        SELECT DISTINCT hw.field
        FROM hw JOIN r ON r.t = hw.t JOIN cur ON cur.run_start = r.run_start, c
        WHERE hw.t <= c.clock AND c.clock < cur.last_t + 600
    )
    SELECT ip, event_time, event_type, url, received_at,
           coalesce(ip IN (SELECT field FROM live), false) AS is_bot
    FROM web_requests
) AS label_by_hash_registry
UNION ALL
SELECT 'label_ever_flagged' AS policy, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE is_bot)::BIGINT AS bot_rows,
       count(DISTINCT ip) FILTER (WHERE is_bot)::BIGINT AS bot_ips
FROM (
    WITH v AS (
        SELECT * FROM web_requests WHERE event_time BETWEEN 0 AND 253402300799
    ), flagged AS (
        SELECT DISTINCT ip FROM (
            SELECT ip, event_time - event_time % 10 AS ws, count(*) AS n FROM v GROUP BY ALL
        ) WHERE n >= 20
    )
    SELECT ip, event_time, event_type, url, received_at, ip IN (SELECT ip FROM flagged) AS is_bot
    FROM v
) AS label_ever_flagged
UNION ALL
SELECT 'label_asof' AS policy, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE is_bot)::BIGINT AS bot_rows,
       count(DISTINCT ip) FILTER (WHERE is_bot)::BIGINT AS bot_ips
FROM (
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
) AS label_asof
UNION ALL
SELECT 'label_replay' AS policy, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE is_bot)::BIGINT AS bot_rows,
       count(DISTINCT ip) FILTER (WHERE is_bot)::BIGINT AS bot_ips
FROM (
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
) AS label_replay
UNION ALL
SELECT 'label_replay_shared_ttl' AS policy, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE is_bot)::BIGINT AS bot_rows,
       count(DISTINCT ip) FILTER (WHERE is_bot)::BIGINT AS bot_ips
FROM (
    WITH v AS (
        SELECT *, (epoch_us(received_at) // 10000000)::BIGINT AS batch_id
        FROM web_requests WHERE event_time BETWEEN 0 AND 253402300799
    ), t AS (
        SELECT *, min(event_time) OVER (PARTITION BY batch_id) AS t0 FROM v
    ), f AS (
        SELECT DISTINCT ip, batch_id AS fb
        FROM (SELECT batch_id, ip, (event_time - t0) // 10 AS bucket, count(*) AS n FROM t GROUP BY ALL)
        WHERE n > 20
    ), w AS (
        SELECT fb, lag(fb) OVER (ORDER BY fb) AS prev FROM (SELECT DISTINCT fb FROM f)
    ), wr AS (
        SELECT fb, max(CASE WHEN prev IS NULL OR fb - prev >= 60 THEN fb END)
                   OVER (ORDER BY fb ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start
        FROM w
    ), bl AS (
        SELECT b.batch_id, (SELECT max(fb) FROM wr WHERE wr.fb <= b.batch_id) AS l
        FROM (SELECT DISTINCT batch_id FROM v) b
    ), live AS (
        SELECT DISTINCT bl.batch_id, f.ip
        FROM bl
        JOIN wr ON wr.fb = bl.l
        JOIN wr wr2 ON wr2.run_start = wr.run_start AND wr2.fb <= bl.l
        JOIN f ON f.fb = wr2.fb
        WHERE (bl.batch_id - bl.l) * 10 < 600
    )
    SELECT v.ip, v.event_time, v.event_type, v.url, v.received_at, v.batch_id,
           EXISTS (SELECT 1 FROM live WHERE live.batch_id = v.batch_id AND live.ip = v.ip) AS is_bot
    FROM v
) AS label_replay_shared_ttl
