-- Per IP: valid requests, clicks, transitions, distinct URLs, first and last event time,
-- active 10-second windows and the busiest window's count.
WITH v AS (
    SELECT * FROM web_requests WHERE event_time BETWEEN 0 AND 253402300799
), w AS (
    SELECT ip, count(*) AS active_windows, max(n) AS peak FROM (
        SELECT ip, event_time - event_time % 10 AS ws, count(*) AS n FROM v GROUP BY ALL
    ) GROUP BY ip
)
SELECT v.ip, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE event_type = 'click')::BIGINT AS clicks,
       count(*) FILTER (WHERE event_type IS DISTINCT FROM 'click')::BIGINT AS transitions,
       count(DISTINCT url)::BIGINT AS distinct_urls,
       min(event_time) AS first_seen, max(event_time) AS last_seen,
       any_value(w.active_windows)::BIGINT AS active_windows,
       any_value(w.peak)::BIGINT AS peak_window_requests
FROM v JOIN w ON w.ip = v.ip GROUP BY v.ip
