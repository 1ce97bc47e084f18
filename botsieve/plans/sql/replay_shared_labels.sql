-- Per-batch replay under one shared 600-second timer: a batch sees every IP flagged so far
-- in the current run of write batches (consecutive writes under 60 batches apart), while
-- the latest write is less than 600 seconds old.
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
