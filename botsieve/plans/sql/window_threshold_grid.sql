-- Flagged windows and IPs for window sizes 5, 10, 30, 60 s and thresholds 10, 20, 50, 100.
WITH v AS (
    SELECT ip, event_time FROM web_requests WHERE event_time BETWEEN 0 AND 253402300799
), sizes AS (
    SELECT unnest([5, 10, 30, 60]) AS w
), thresholds AS (
    SELECT unnest([10, 20, 50, 100]) AS t
), c AS (
    SELECT sizes.w, v.ip, v.event_time - v.event_time % sizes.w AS ws, count(*) AS n
    FROM v, sizes GROUP BY ALL
)
SELECT sizes.w::INTEGER AS window_seconds,
       thresholds.t::INTEGER AS threshold,
       (SELECT count(*) FROM c WHERE c.w = sizes.w AND c.n >= thresholds.t)::BIGINT AS flagged_windows,
       (SELECT count(DISTINCT ip) FROM c WHERE c.w = sizes.w AND c.n >= thresholds.t)::BIGINT AS flagged_ips
FROM sizes, thresholds
