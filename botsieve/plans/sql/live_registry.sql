-- Per-IP registry entries live at the latest write second (each IP lives 600 s after its last write).
WITH r AS (
    SELECT ip, written_at,
           CASE WHEN regexp_full_match(window_text, '\{\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}, \d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\}')
                THEN epoch(try_strptime(substr(window_text, 2, 19), '%Y-%m-%d %H:%M:%S'))::BIGINT END AS ws,
           CASE WHEN regexp_full_match(window_text, '\{\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}, \d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\}')
                THEN epoch(try_strptime(substr(window_text, 23, 19), '%Y-%m-%d %H:%M:%S'))::BIGINT END AS we,
           requests_count::BIGINT AS requests, click_rate::BIGINT AS clicks,
           transitions_rate::BIGINT AS transitions,
           epoch_us(written_at) // 1000000 AS flagged_at
    FROM flag_writes
), c AS (
    SELECT max(flagged_at) AS clock FROM r
), r2 AS (
    SELECT r.*, CASE WHEN ws IS NULL OR we IS NULL THEN NULL ELSE ws END AS window_start,
                CASE WHEN ws IS NULL OR we IS NULL THEN NULL ELSE we END AS window_end
    FROM r, c WHERE flagged_at <= c.clock
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ip ORDER BY written_at DESC, window_start DESC NULLS LAST,
                                 requests DESC NULLS LAST, clicks DESC NULLS LAST,
                                 transitions DESC NULLS LAST) AS rn
    FROM r2
)
SELECT ip, window_start, window_end, requests, clicks, transitions, flagged_at, flagged_at + 600 AS expires_at
FROM ranked, c WHERE rn = 1 AND c.clock < flagged_at + 600
