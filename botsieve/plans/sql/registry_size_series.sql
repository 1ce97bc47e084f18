-- Per minute clock from the first write until 660 s after the last: live IPs and writes in the last minute.
WITH w AS (
    SELECT ip, epoch_us(written_at) // 1000000 AS f FROM flag_writes
), b AS (
    SELECT min(f) AS lo, max(f) AS hi FROM w
), clocks AS (
    SELECT range AS clock FROM b, range(((b.lo + 59) // 60) * 60, b.hi + 660, 60)
)
SELECT clock,
       (SELECT count(DISTINCT ip) FROM w WHERE w.f > clock - 600 AND w.f <= clock)::BIGINT AS live_ips,
       (SELECT count(*) FROM w WHERE w.f > clock - 60 AND w.f <= clock)::BIGINT AS writes
FROM clocks
