-- Addresses whose ASCII-lower-cased form comes from at least two distinct spellings.
SELECT translate(ip, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS ip_lower,
       count(DISTINCT ip)::BIGINT AS spellings, count(*)::BIGINT AS rows
FROM web_requests GROUP BY 1 HAVING count(DISTINCT ip) >= 2
