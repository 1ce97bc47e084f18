-- Shared-hash writes with the summary text read into columns and the key check.
WITH p AS (
    SELECT field, summary, epoch_us(written_at) // 1000000 AS written_at,
           regexp_full_match(summary, '\{ip: ([^,]*), clickRate: (\d+), transitionsRate: (\d+), requestsCount: (\d+)\}') AS ok
    FROM hash_writes
)
SELECT field,
       CASE WHEN ok THEN regexp_extract(summary, '^\{ip: ([^,]*),', 1) END AS ip,
       CASE WHEN ok THEN TRY_CAST(regexp_extract(summary, 'clickRate: (\d+),', 1) AS BIGINT) END AS clicks,
       CASE WHEN ok THEN TRY_CAST(regexp_extract(summary, 'transitionsRate: (\d+),', 1) AS BIGINT) END AS transitions,
       CASE WHEN ok THEN TRY_CAST(regexp_extract(summary, 'requestsCount: (\d+)\}$', 1) AS BIGINT) END AS requests,
       written_at,
       CASE WHEN ok THEN field = regexp_extract(summary, '^\{ip: ([^,]*),', 1) END AS key_matches
FROM p
