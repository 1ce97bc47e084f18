-- Per IP, maximal runs of flag writes less than 600 s apart: live from the first write
-- until 600 s after the last.
WITH w AS (
    SELECT ip, epoch_us(written_at) // 1000000 AS f FROM flag_writes
), d AS (
    SELECT ip, f, count(*) AS n FROM w GROUP BY ip, f
), s AS (
    SELECT *, CASE WHEN lag(f) OVER (PARTITION BY ip ORDER BY f) IS NULL
                     OR f - lag(f) OVER (PARTITION BY ip ORDER BY f) >= 600 THEN 1 ELSE 0 END AS new_run
    FROM d
), g AS (
    SELECT *, sum(new_run) OVER (PARTITION BY ip ORDER BY f ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM s
)
SELECT ip, min(f) AS live_from, max(f) + 600 AS live_until, sum(n)::BIGINT AS writes
FROM g GROUP BY ip, run
