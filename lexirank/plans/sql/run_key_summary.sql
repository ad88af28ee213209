-- DuckDB reference over count_lines: per run folder (the path up to its last
-- '/'), the keys its valid lines count, their total, and how many of those keys
-- other runs count too.  Rows equal in path and line_no are one line.
WITH lines AS (SELECT DISTINCT path, line_no, line FROM count_lines), t AS (SELECT *, regexp_replace(line, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS t FROM lines), k AS (SELECT *, CASE WHEN strpos(t, chr(9)) > 0 THEN split_part(t, chr(9), 1) ELSE regexp_extract(t, '^([^ \t\n\x0B\f\r]+)', 1) END AS key, CASE WHEN strpos(t, chr(9)) > 0 THEN substr(t, strpos(t, chr(9)) + 1) ELSE regexp_extract(t, '(?s)^[^ \t\n\x0B\f\r]+[ \t\n\x0B\f\r]+(.*)$', 1) END AS rest FROM t), f AS (SELECT *, regexp_extract(rest, '^[ \t\n\x0B\f\r]*([^ \t\n\x0B\f\r]+)', 1) AS field FROM k), parsed AS (SELECT path, line_no, line, split_part(key, '-', 1) AS word, substr(key, strpos(key, '-') + 1) AS doc, CASE WHEN field = '' THEN CAST(0 AS BIGINT) ELSE TRY_CAST(field AS BIGINT) END AS cnt, CASE WHEN t = '' THEN 'blank' WHEN strpos(key, '-') = 0 THEN 'no_hyphen' WHEN substr(key, strpos(key, '-') + 1) = '' THEN 'empty_doc' WHEN field <> '' AND (NOT regexp_matches(field, '^[+-]?[0-9]+$') OR TRY_CAST(field AS BIGINT) IS NULL) THEN 'bad_count' END AS problem FROM f), valid AS (SELECT path, word, doc, cnt FROM parsed WHERE problem IS NULL), per_run_key AS (SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS run, word, doc, sum(cnt) AS cnt FROM valid GROUP BY 1, 2, 3), runs_per_key AS (SELECT word, doc, count(*) AS runs FROM per_run_key GROUP BY word, doc)
SELECT p.run, CAST(count(*) AS BIGINT) AS keys, CAST(sum(p.cnt) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE r.runs > 1) AS BIGINT) AS shared_keys FROM per_run_key p JOIN runs_per_key r USING (word, doc) GROUP BY p.run
