-- Cleaned spool lines that are not empty.
WITH a AS (
    SELECT spool_file, line_no,
           CASE WHEN starts_with(value, '[') THEN substr(value, 2) ELSE value END AS v
    FROM request_lines
), b AS (
    SELECT spool_file, line_no,
           CASE WHEN ends_with(v, ']') OR ends_with(v, ',') THEN substr(v, 1, length(v) - 1) ELSE v END AS value
    FROM a
)
SELECT * FROM b WHERE value <> ''
