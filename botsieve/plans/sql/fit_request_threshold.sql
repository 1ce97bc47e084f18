-- The threshold in 1..100 with the best F1 against the latest analyst verdicts (smallest on ties).
WITH verdicts AS (
    SELECT ip, arg_max(is_bot, (reviewed_at, is_bot)) AS verdict FROM ip_reviews GROUP BY ip
), w AS (
    SELECT ip, event_time - event_time % 10 AS ws, count(*) AS n
    FROM web_requests WHERE event_time BETWEEN 0 AND 253402300799 GROUP BY ALL
), peaks AS (
    SELECT ip, max(n) AS peak FROM w GROUP BY ip
), k AS (
    SELECT range AS threshold FROM range(1, 101)
), c AS (
    SELECT k.threshold,
           (SELECT count(*) FROM peaks JOIN verdicts USING (ip) WHERE peak >= k.threshold AND verdict) AS tp,
           (SELECT count(*) FROM peaks JOIN verdicts USING (ip) WHERE peak >= k.threshold AND NOT verdict) AS fp,
           (SELECT count(*) FROM verdicts LEFT JOIN peaks USING (ip)
             WHERE verdict AND coalesce(peak, 0) < k.threshold) AS fn
    FROM k
), s AS (
    SELECT *,
           CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p,
           CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS r
    FROM c
)
SELECT threshold::INTEGER AS threshold, tp::BIGINT AS true_pos, fp::BIGINT AS false_pos, fn::BIGINT AS false_neg,
       p::DOUBLE AS precision, r::DOUBLE AS recall,
       (CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END)::DOUBLE AS f1
FROM s
ORDER BY f1 DESC, threshold ASC
LIMIT 1
