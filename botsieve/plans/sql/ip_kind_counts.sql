-- Rows and distinct addresses per address form: ipv4, ipv6 or other.
WITH k AS (
    SELECT ip,
           CASE WHEN regexp_full_match(ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}') THEN 'ipv4'
                WHEN regexp_full_match(ip, '[0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4}){7}') THEN 'ipv6'
                WHEN regexp_full_match(ip, '([0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4})*)?::([0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4})*)?')
                     AND len(list_filter(string_split(ip, ':'), lambda g: g <> '')) <= 7 THEN 'ipv6'
                ELSE 'other' END AS kind
    FROM web_requests
)
SELECT kind, count(*)::BIGINT AS rows, count(DISTINCT ip)::BIGINT AS ips FROM k GROUP BY kind
