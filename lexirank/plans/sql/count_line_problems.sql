-- DuckDB reference over count_lines: every blank or malformed line (rows equal
-- in path and line_no are one line).  The line is trimmed; the key ends at the
-- first tab, else at the first white space; the count is the next field.
WITH lines AS (SELECT DISTINCT path, line_no, line FROM count_lines), t AS (SELECT *, regexp_replace(line, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS t FROM lines), k AS (SELECT *, CASE WHEN strpos(t, chr(9)) > 0 THEN split_part(t, chr(9), 1) ELSE regexp_extract(t, '^([^ \t\n\x0B\f\r]+)', 1) END AS key, CASE WHEN strpos(t, chr(9)) > 0 THEN substr(t, strpos(t, chr(9)) + 1) ELSE regexp_extract(t, '(?s)^[^ \t\n\x0B\f\r]+[ \t\n\x0B\f\r]+(.*)$', 1) END AS rest FROM t), f AS (SELECT *, regexp_extract(rest, '^[ \t\n\x0B\f\r]*([^ \t\n\x0B\f\r]+)', 1) AS field FROM k), p AS (SELECT path, line_no, line, CASE WHEN t = '' THEN 'blank' WHEN strpos(key, '-') = 0 THEN 'no_hyphen' WHEN substr(key, strpos(key, '-') + 1) = '' THEN 'empty_doc' WHEN field <> '' AND (NOT regexp_matches(field, '^[+-]?[0-9]+$') OR TRY_CAST(field AS BIGINT) IS NULL) THEN 'bad_count' END AS problem FROM f)
SELECT path, line_no, line, problem FROM p WHERE problem IS NOT NULL
