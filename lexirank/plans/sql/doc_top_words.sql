-- DuckDB reference over the passages table.  Words: maximal a-z runs of the
-- lower-cased text.  DuckDB lower-cases U+0130 to a bare 'i' where Spark keeps a
-- combining dot (a separator), so that letter is rewritten as 'i ' first.
WITH tokens AS (SELECT doc, unnest(regexp_extract_all(lower(replace(text, chr(304), 'i ')), '[a-z]+')) AS word FROM passages), counts AS (SELECT word, doc, CAST(count(*) AS BIGINT) AS cnt FROM tokens GROUP BY word, doc)
SELECT doc, CAST(rank AS INTEGER) AS rank, word, cnt FROM (
  SELECT doc, word, cnt, row_number() OVER (PARTITION BY doc ORDER BY cnt DESC, word) AS rank FROM counts
) WHERE rank <= 5
