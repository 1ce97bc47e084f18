-- Every event type value as sent (null included): rows, distinct IPs, and whether it is a click.
SELECT event_type, count(*)::BIGINT AS rows, count(DISTINCT ip)::BIGINT AS ips,
       coalesce(event_type = 'click', false) AS is_click
FROM web_requests GROUP BY event_type
