-- Per post id (digits right after the first /post/): requests, as-of bot requests, others, bot IPs.
WITH v AS (
    SELECT * FROM web_requests WHERE event_time BETWEEN 0 AND 253402300799
), s AS (
    SELECT ip, event_time - event_time % 10 AS ws, event_time, count(*) AS n FROM v GROUP BY ALL
), q AS (
    SELECT ip, event_time AS qt
    FROM (SELECT *, sum(n) OVER (PARTITION BY ip, ws ORDER BY event_time) AS running FROM s)
    WHERE running >= 20
), labelled AS (
    SELECT v.ip,
           regexp_extract(split_part(v.url, '/post/', 2), '^[0-9]+') AS digits,
           v.url LIKE '%/post/%' AS has_post,
           EXISTS (SELECT 1 FROM q WHERE q.ip = v.ip AND q.qt <= v.event_time AND v.event_time < q.qt + 600) AS is_bot
    FROM v
)
SELECT digits::BIGINT AS post_id,
       count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE is_bot)::BIGINT AS bot_requests,
       count(*) FILTER (WHERE NOT is_bot)::BIGINT AS other_requests,
       count(DISTINCT ip) FILTER (WHERE is_bot)::BIGINT AS bot_ips
FROM labelled
WHERE has_post AND length(digits) BETWEEN 1 AND 18
GROUP BY 1
