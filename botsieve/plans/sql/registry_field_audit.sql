-- Shared-hash (field, summary address) pairs where the address is unreadable or differs from the field.
WITH p AS (
    SELECT field, epoch_us(written_at) // 1000000 AS t,
           CASE WHEN regexp_full_match(summary, '\{ip: ([^,]*), clickRate: (\d+), transitionsRate: (\d+), requestsCount: (\d+)\}')
                THEN regexp_extract(summary, '^\{ip: ([^,]*),', 1) END AS ip
    FROM hash_writes
)
SELECT field, ip, count(*)::BIGINT AS writes, min(t) AS first_written, max(t) AS last_written
FROM p WHERE ip IS NULL OR field <> ip
GROUP BY field, ip
