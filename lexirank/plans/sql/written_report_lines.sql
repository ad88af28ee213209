-- DuckDB reference: the passages' index report lines numbered from 0 in
-- (word, pos) order; pos 0 is the word's own line.
WITH tokens AS (SELECT doc, unnest(regexp_extract_all(lower(replace(text, chr(304), 'i ')), '[a-z]+')) AS word FROM passages), counts AS (SELECT word, doc, count(*) AS cnt FROM tokens GROUP BY word, doc), ranked AS (SELECT word, doc, cnt, row_number() OVER (PARTITION BY word ORDER BY cnt DESC, doc) AS pos FROM counts), report AS (SELECT word, 0 AS pos, word AS line FROM ranked WHERE pos = 1 UNION ALL SELECT word, pos, '<' || doc || ',' || chr(9) || CAST(cnt AS VARCHAR) || '>' FROM ranked)
SELECT CAST(row_number() OVER (ORDER BY word, pos) - 1 AS BIGINT) AS line_no, line FROM report
