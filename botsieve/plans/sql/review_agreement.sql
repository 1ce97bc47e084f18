-- Reviewed IPs: latest verdict (bot wins ties), reviews, valid requests, flagged windows, outcome.
WITH verdicts AS (
    SELECT ip,
           arg_max(is_bot, (reviewed_at, is_bot)) AS verdict,
           count(*)::BIGINT AS reviews
    FROM ip_reviews GROUP BY ip
), w AS (
    SELECT ip, event_time - event_time % 10 AS ws, count(*) AS n
    FROM web_requests WHERE event_time BETWEEN 0 AND 253402300799 GROUP BY ALL
), per_ip AS (
    SELECT ip, sum(n)::BIGINT AS requests, count(*) FILTER (WHERE n >= 20)::BIGINT AS flagged_windows
    FROM w GROUP BY ip
)
SELECT verdicts.ip, verdict, reviews,
       coalesce(requests, 0)::BIGINT AS requests,
       coalesce(flagged_windows, 0)::BIGINT AS flagged_windows,
       CASE WHEN verdict AND coalesce(flagged_windows, 0) > 0 THEN 'caught'
            WHEN verdict THEN 'missed'
            WHEN coalesce(flagged_windows, 0) > 0 THEN 'false_alarm'
            ELSE 'clear' END AS outcome
FROM verdicts LEFT JOIN per_ip ON per_ip.ip = verdicts.ip
