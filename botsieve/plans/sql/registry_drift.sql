-- Flagged windows where stored flag writes and windows recomputed from requests disagree.
WITH stored AS (
    SELECT ip,
           epoch(try_strptime(substr(window_text, 2, 19), '%Y-%m-%d %H:%M:%S'))::BIGINT AS window_start,
           count(*)::BIGINT AS registry_writes,
           max(requests_count)::BIGINT AS registry_requests
    FROM flag_writes
    WHERE regexp_full_match(window_text, '\{\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}, \d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\}')
      AND try_strptime(substr(window_text, 2, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL
      AND try_strptime(substr(window_text, 23, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL
    GROUP BY 1, 2
), recomputed AS (
    SELECT ip, event_time - event_time % 10 AS window_start, count(*)::BIGINT AS recomputed_requests
    FROM web_requests WHERE event_time BETWEEN 0 AND 253402300799
    GROUP BY ALL HAVING count(*) >= 20
), j AS (
    SELECT coalesce(s.ip, r.ip) AS ip, coalesce(s.window_start, r.window_start) AS window_start,
           coalesce(s.registry_writes, 0)::BIGINT AS registry_writes, s.registry_requests, r.recomputed_requests,
           CASE WHEN r.recomputed_requests IS NULL THEN 'registry_only'
                WHEN s.registry_writes IS NULL THEN 'requests_only'
                WHEN s.registry_requests > r.recomputed_requests THEN 'count_above_requests'
                ELSE 'agree' END AS status
    FROM stored s FULL JOIN recomputed r ON s.ip = r.ip AND s.window_start = r.window_start
)
SELECT * FROM j WHERE status <> 'agree'
