-- The 20 IPs with the most valid requests, ties by IP in code-point order.
SELECT row_number() OVER (ORDER BY n DESC, ip COLLATE C ASC)::INTEGER AS rank, ip, n::BIGINT AS requests
FROM (SELECT ip, count(*) AS n FROM web_requests WHERE event_time BETWEEN 0 AND 253402300799 GROUP BY ip)
ORDER BY n DESC, ip COLLATE C ASC
LIMIT 20
