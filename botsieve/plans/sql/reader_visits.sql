-- Requests that the as-of rule labels false, grouped per IP with pauses under 1800 s; rows of one second share a visit.
WITH valid AS (
    SELECT ip, event_time, event_type, url, event_time - event_time % 10 AS w
    FROM web_requests WHERE event_time BETWEEN 0 AND 253402300799
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY ip, w ORDER BY event_time) AS so_far FROM valid
), qualified AS (
    SELECT DISTINCT ip, event_time AS q FROM counted WHERE so_far >= 20
), human AS (
    SELECT * FROM valid v WHERE NOT EXISTS (
        SELECT 1 FROM qualified b WHERE b.ip = v.ip AND b.q <= v.event_time AND v.event_time < b.q + 600)
), marked AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY ip ORDER BY event_time) AS pause FROM human
), visits AS (
    SELECT *, sum(CASE WHEN pause IS NULL OR pause >= 1800 THEN 1 ELSE 0 END)
        OVER (PARTITION BY ip ORDER BY event_time) AS visit
    FROM marked
)
SELECT ip, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS requests,
    count(*) FILTER (event_type = 'click') AS clicks, count(DISTINCT url) AS distinct_urls
FROM visits GROUP BY ip, visit
