-- Event-time windows holding at least 20 valid requests of one IP.
SELECT ip,
       event_time - event_time % 10 AS window_start,
       event_time - event_time % 10 + 10 AS window_end,
       count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE event_type = 'click')::BIGINT AS clicks,
       count(*) FILTER (WHERE event_type IS DISTINCT FROM 'click')::BIGINT AS transitions
FROM web_requests
WHERE event_time BETWEEN 0 AND 253402300799
GROUP BY ALL
HAVING count(*) >= 20
