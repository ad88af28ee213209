-- DuckDB reference over the passages table.  Words: maximal a-z runs of the
-- lower-cased text.  DuckDB lower-cases U+0130 to a bare 'i' where Spark keeps a
-- combining dot (a separator), so that letter is rewritten as 'i ' first.
WITH tokens AS (SELECT doc, unnest(regexp_extract_all(lower(replace(text, chr(304), 'i ')), '[a-z]+')) AS word FROM passages), counts AS (SELECT word, doc, CAST(count(*) AS BIGINT) AS cnt FROM tokens GROUP BY word, doc), df AS (SELECT word, count(*) AS n FROM counts GROUP BY word)
SELECT
  (SELECT CAST(count(DISTINCT doc) AS BIGINT) FROM passages) AS documents,
  (SELECT CAST(count(DISTINCT doc) AS BIGINT) FROM passages WHERE regexp_matches(text, '[^\x00-\x7F]')) AS non_ascii_documents,
  (SELECT CAST(count(*) AS BIGINT) FROM tokens) AS tokens,
  (SELECT CAST(count(*) AS BIGINT) FROM df) AS distinct_words,
  (SELECT CAST(count(*) AS BIGINT) FROM counts) AS postings,
  (SELECT CAST(coalesce(max(n), 0) AS BIGINT) FROM df) AS longest_posting
