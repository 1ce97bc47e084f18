-- The shared hash at its latest write second: each field of the current run from its latest
-- write there (ties: more requests, more clicks, nulls last, then the later summary).
WITH w AS (
    SELECT field, summary, epoch_us(written_at) // 1000000 AS t,
           regexp_full_match(summary, '\{ip: ([^,]*), clickRate: (\d+), transitionsRate: (\d+), requestsCount: (\d+)\}') AS ok
    FROM hash_writes
), p AS (
    SELECT field, summary, t,
           CASE WHEN ok THEN regexp_extract(summary, '^\{ip: ([^,]*),', 1) END AS ip,
           CASE WHEN ok THEN TRY_CAST(regexp_extract(summary, 'clickRate: (\d+),', 1) AS BIGINT) END AS clicks,
           CASE WHEN ok THEN TRY_CAST(regexp_extract(summary, 'transitionsRate: (\d+),', 1) AS BIGINT) END AS transitions,
           CASE WHEN ok THEN TRY_CAST(regexp_extract(summary, 'requestsCount: (\d+)\}$', 1) AS BIGINT) END AS requests
    FROM w
), c AS (
    SELECT max(t) AS clock FROM p
), d AS (
    SELECT t, lag(t) OVER (ORDER BY t) AS prev FROM (SELECT DISTINCT t FROM p, c WHERE t <= c.clock)
), r AS (
    SELECT t, max(CASE WHEN prev IS NULL OR t - prev >= 600 THEN t END)
              OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start
    FROM d
), cur AS (
    SELECT run_start, t AS last_t FROM r WHERE t = (SELECT max(t) FROM r)
), in_run AS (
    SELECT p.*, cur.last_t FROM p JOIN r ON r.t = p.t JOIN cur ON cur.run_start = r.run_start, c
    WHERE p.t <= c.clock AND c.clock < cur.last_t + 600
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY field ORDER BY t DESC, requests DESC NULLS LAST,
                                 clicks DESC NULLS LAST, summary DESC) AS rn
    FROM in_run
)
SELECT field, ip, clicks, transitions, requests, t AS last_written_at, last_t + 600 AS expires_at
FROM ranked WHERE rn = 1
