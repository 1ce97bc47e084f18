-- Valid rows per lateness band (arrival minus event time): rows, IPs and the largest lateness.
WITH v AS (
    SELECT ip, epoch_us(received_at) / 1000000.0 - event_time AS lateness
    FROM web_requests WHERE event_time BETWEEN 0 AND 253402300799
)
SELECT CASE WHEN lateness < 0 THEN 'early' WHEN lateness < 2 THEN '0-2s' WHEN lateness < 10 THEN '2-10s'
            WHEN lateness < 60 THEN '10-60s' WHEN lateness < 600 THEN '1-10min'
            WHEN lateness < 3600 THEN '10-60min' ELSE '1h+' END AS band,
       count(*)::BIGINT AS rows, count(DISTINCT ip)::BIGINT AS ips, max(lateness)::DOUBLE AS max_lateness
FROM v GROUP BY 1
