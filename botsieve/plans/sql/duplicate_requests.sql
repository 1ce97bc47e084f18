-- Requests with identical ip, event_time, event_type and url (null equal to null) seen
-- at least twice, with their distinct arrival times.
SELECT ip, event_time, event_type, url, count(*)::BIGINT AS rows, count(DISTINCT received_at)::BIGINT AS arrivals
FROM web_requests GROUP BY ALL HAVING count(*) >= 2
