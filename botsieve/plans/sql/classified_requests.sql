-- Valid requests classified as click or transition, with their event timestamp.
SELECT ip,
       event_time,
       to_timestamp(event_time) AS event_ts,
       (CASE WHEN event_type = 'click' THEN 1 ELSE 0 END)::BIGINT AS clicks,
       (CASE WHEN event_type = 'click' THEN 0 ELSE 1 END)::BIGINT AS transitions,
       1::BIGINT AS requests
FROM web_requests
WHERE event_time BETWEEN 0 AND 253402300799
