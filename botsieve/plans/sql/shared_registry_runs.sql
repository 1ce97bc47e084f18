-- Runs of shared-hash writes less than 600 s apart; the hash expires 600 s after a run's last write.
WITH w AS (
    SELECT field, epoch_us(written_at) // 1000000 AS t FROM hash_writes
), d AS (
    SELECT t, lag(t) OVER (ORDER BY t) AS prev FROM (SELECT DISTINCT t FROM w)
), r AS (
    SELECT t, max(CASE WHEN prev IS NULL OR t - prev >= 600 THEN t END)
              OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start
    FROM d
)
SELECT r.run_start, max(w.t) + 600 AS run_end, count(DISTINCT w.t)::BIGINT AS batches,
       count(*)::BIGINT AS writes, count(DISTINCT w.field)::BIGINT AS fields
FROM w JOIN r ON r.t = w.t GROUP BY r.run_start
