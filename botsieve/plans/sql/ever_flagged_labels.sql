-- Valid requests labelled true when their IP ever had a window with at least 20 valid rows.
WITH v AS (
    SELECT * FROM web_requests WHERE event_time BETWEEN 0 AND 253402300799
), flagged AS (
    SELECT DISTINCT ip FROM (
        SELECT ip, event_time - event_time % 10 AS ws, count(*) AS n FROM v GROUP BY ALL
    ) WHERE n >= 20
)
SELECT ip, event_time, event_type, url, received_at, ip IN (SELECT ip FROM flagged) AS is_bot
FROM v
