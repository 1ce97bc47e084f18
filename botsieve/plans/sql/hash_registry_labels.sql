-- Every request labelled by the fields of the shared hash live at the latest write second.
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
