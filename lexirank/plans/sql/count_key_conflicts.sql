-- DuckDB reference over count_lines: keys whose valid lines (rows equal in
-- path and line_no are one line) carry more than one distinct count.  Lines
-- are trimmed; the key ends at the first tab, else the first white space.
WITH lines AS (SELECT DISTINCT path, line_no, line FROM count_lines), t AS (SELECT *, regexp_replace(line, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS t FROM lines), k AS (SELECT *, CASE WHEN strpos(t, chr(9)) > 0 THEN split_part(t, chr(9), 1) ELSE regexp_extract(t, '^([^ \t\n\x0B\f\r]+)', 1) END AS key, CASE WHEN strpos(t, chr(9)) > 0 THEN substr(t, strpos(t, chr(9)) + 1) ELSE regexp_extract(t, '(?s)^[^ \t\n\x0B\f\r]+[ \t\n\x0B\f\r]+(.*)$', 1) END AS rest FROM t), f AS (SELECT *, regexp_extract(rest, '^[ \t\n\x0B\f\r]*([^ \t\n\x0B\f\r]+)', 1) AS field FROM k), parsed AS (SELECT path, line_no, line, split_part(key, '-', 1) AS word, substr(key, strpos(key, '-') + 1) AS doc, CASE WHEN field = '' THEN CAST(0 AS BIGINT) ELSE TRY_CAST(field AS BIGINT) END AS cnt, CASE WHEN t = '' THEN 'blank' WHEN strpos(key, '-') = 0 THEN 'no_hyphen' WHEN substr(key, strpos(key, '-') + 1) = '' THEN 'empty_doc' WHEN field <> '' AND (NOT regexp_matches(field, '^[+-]?[0-9]+$') OR TRY_CAST(field AS BIGINT) IS NULL) THEN 'bad_count' END AS problem FROM f), valid AS (SELECT path, word, doc, cnt FROM parsed WHERE problem IS NULL)
SELECT word, doc, CAST(count(DISTINCT path) AS BIGINT) AS files, CAST(count(DISTINCT cnt) AS BIGINT) AS counts, min(cnt) AS min_cnt, max(cnt) AS max_cnt FROM valid GROUP BY word, doc HAVING count(DISTINCT cnt) > 1
