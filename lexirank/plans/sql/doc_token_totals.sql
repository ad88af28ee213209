-- DuckDB reference over the passages table.  Words: maximal a-z runs of the
-- lower-cased text.  DuckDB lower-cases U+0130 to a bare 'i' where Spark keeps a
-- combining dot (a separator), so that letter is rewritten as 'i ' first.
WITH per_passage AS (
  SELECT doc, coalesce(len(regexp_extract_all(lower(replace(text, chr(304), 'i ')), '[a-z]+')), 0) AS n FROM passages
), tokens AS (SELECT doc, unnest(regexp_extract_all(lower(replace(text, chr(304), 'i ')), '[a-z]+')) AS word FROM passages), distinct_words AS (
  SELECT doc, CAST(count(DISTINCT word) AS BIGINT) AS distinct_words FROM tokens GROUP BY doc
)
SELECT p.doc, p.passages, p.tokens, coalesce(d.distinct_words, 0) AS distinct_words, p.empty_passages
FROM (
  SELECT doc, CAST(count(*) AS BIGINT) AS passages, CAST(sum(n) AS BIGINT) AS tokens,
         CAST(count(*) FILTER (WHERE n = 0) AS BIGINT) AS empty_passages
  FROM per_passage GROUP BY doc
) p LEFT JOIN distinct_words d USING (doc)
