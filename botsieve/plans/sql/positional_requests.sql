-- Cleaned spool lines parsed by position: braces, quotes and spaces deleted, trailing
-- commas dropped, split on commas; values 1-4 (after the first colon) are time, type, ip, url.
WITH a AS (
    SELECT spool_file, line_no,
           CASE WHEN starts_with(value, '[') THEN substr(value, 2) ELSE value END AS v
    FROM request_lines
), b AS (
    SELECT spool_file, line_no,
           CASE WHEN ends_with(v, ']') OR ends_with(v, ',') THEN substr(v, 1, length(v) - 1) ELSE v END AS value
    FROM a
), c AS (
    SELECT spool_file, line_no,
           string_split(regexp_replace(translate(value, '{}" ', ''), ',+$', ''), ',') AS tokens
    FROM b
), d AS (
    SELECT spool_file, line_no,
           list_transform(tokens, lambda x: substr(x, strpos(x, ':') + 1)) AS vals
    FROM c
    WHERE len(tokens) >= 4 AND list_bool_and(list_transform(tokens, lambda x: strpos(x, ':') > 0))
)
SELECT spool_file, line_no, vals[3] AS ip, TRY_CAST(vals[1] AS BIGINT) AS event_time,
       vals[2] AS event_type, vals[4] AS url
FROM d
WHERE regexp_full_match(vals[1], '[0-9]+')
  AND TRY_CAST(vals[1] AS BIGINT) BETWEEN 0 AND 253402300799
