-- Per minute of event time: requests, clicks, transitions and distinct IPs.
SELECT event_time - event_time % 60 AS minute_start,
       count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE event_type = 'click')::BIGINT AS clicks,
       count(*) FILTER (WHERE event_type IS DISTINCT FROM 'click')::BIGINT AS transitions,
       count(DISTINCT ip)::BIGINT AS ips
FROM web_requests WHERE event_time BETWEEN 0 AND 253402300799
GROUP BY 1
