-- DuckDB reference: the passages' term counts as count-file lines
-- (word-doc<TAB>cnt), numbered from 0 in (word, doc) order.
WITH tokens AS (SELECT doc, unnest(regexp_extract_all(lower(replace(text, chr(304), 'i ')), '[a-z]+')) AS word FROM passages), counts AS (SELECT word, doc, count(*) AS cnt FROM tokens GROUP BY word, doc)
SELECT CAST(row_number() OVER (ORDER BY word, doc) - 1 AS BIGINT) AS line_no, word || '-' || doc || chr(9) || CAST(cnt AS VARCHAR) AS line FROM counts
