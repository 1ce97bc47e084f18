-- Valid rows whose window end is at or below the watermark: the greatest valid event time
-- among strictly earlier arrivals, minus 10.
WITH v AS (
    SELECT * FROM web_requests WHERE event_time BETWEEN 0 AND 253402300799
), a AS (
    SELECT received_at, max(event_time) AS m FROM v GROUP BY received_at
), wm AS (
    SELECT received_at,
           max(m) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10 AS watermark
    FROM a
)
SELECT v.ip, v.event_time, v.received_at, v.event_time - v.event_time % 10 + 10 AS window_end, wm.watermark
FROM v JOIN wm ON wm.received_at = v.received_at
WHERE wm.watermark IS NOT NULL AND v.event_time - v.event_time % 10 + 10 <= wm.watermark
