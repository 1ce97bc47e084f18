-- IPs carrying at least 1% of all rows, with their share and distinct event seconds.
WITH t AS (SELECT count(*) AS total FROM web_requests)
SELECT ip, count(*)::BIGINT AS rows, count(*) / any_value(t.total) AS share,
       count(DISTINCT event_time)::BIGINT AS distinct_seconds
FROM web_requests, t GROUP BY ip HAVING count(*) / any_value(t.total) >= 0.01
