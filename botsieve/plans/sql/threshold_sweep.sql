-- For thresholds 1..100: IPs whose busiest 10-second window reaches it, and agreement
-- with the latest analyst verdicts.
WITH verdicts AS (
    SELECT ip, arg_max(is_bot, (reviewed_at, is_bot)) AS verdict FROM ip_reviews GROUP BY ip
), w AS (
    SELECT ip, event_time - event_time % 10 AS ws, count(*) AS n
    FROM web_requests WHERE event_time BETWEEN 0 AND 253402300799 GROUP BY ALL
), peaks AS (
    SELECT ip, max(n) AS peak FROM w GROUP BY ip
), k AS (
    SELECT range AS threshold FROM range(1, 101)
)
SELECT k.threshold::INTEGER AS threshold,
       (SELECT count(*) FROM peaks WHERE peak >= k.threshold)::BIGINT AS flagged_ips,
       (SELECT count(*) FROM peaks JOIN verdicts USING (ip) WHERE peak >= k.threshold AND verdict)::BIGINT AS true_pos,
       (SELECT count(*) FROM peaks JOIN verdicts USING (ip) WHERE peak >= k.threshold AND NOT verdict)::BIGINT AS false_pos,
       (SELECT count(*) FROM verdicts LEFT JOIN peaks USING (ip)
         WHERE verdict AND coalesce(peak, 0) < k.threshold)::BIGINT AS false_neg
FROM k
