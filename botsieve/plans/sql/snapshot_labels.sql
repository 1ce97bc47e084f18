-- Every request labelled by the per-IP registry live at the latest write second.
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
