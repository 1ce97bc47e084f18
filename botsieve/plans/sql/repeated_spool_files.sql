-- Spool files whose lines equal another file's line for line, with the least name of the group.
WITH f AS (
    SELECT spool_file, count(*)::BIGINT AS lines,
           string_agg(line_no::VARCHAR || ':' || value, chr(10) || chr(0) ORDER BY line_no) AS content
    FROM request_lines GROUP BY spool_file
), g AS (
    SELECT lines, content, min(spool_file) AS copy_of, count(*)::BIGINT AS group_size
    FROM f GROUP BY lines, content HAVING count(*) >= 2
)
SELECT f.spool_file, g.copy_of, g.group_size, f.lines
FROM f JOIN g ON f.lines = g.lines AND f.content = g.content
