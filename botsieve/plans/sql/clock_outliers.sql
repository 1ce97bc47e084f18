-- Requests whose event time is out of range, over 300 s ahead of arrival or over a day behind it.
WITH r AS (
    SELECT *,
           CASE WHEN event_time IS NULL OR event_time NOT BETWEEN 0 AND 253402300799 THEN 'out_of_range'
                WHEN event_time > epoch_us(received_at) / 1000000.0 + 300 THEN 'ahead'
                WHEN event_time < epoch_us(received_at) / 1000000.0 - 86400 THEN 'stale' END AS reason
    FROM web_requests
)
SELECT ip, event_time, event_type, url, received_at, reason FROM r WHERE reason IS NOT NULL
