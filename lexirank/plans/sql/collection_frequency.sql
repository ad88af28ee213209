-- DuckDB reference over the passages table.  Words: maximal a-z runs of the
-- lower-cased text.  DuckDB lower-cases U+0130 to a bare 'i' where Spark keeps a
-- combining dot (a separator), so that letter is rewritten as 'i ' first.
WITH tokens AS (SELECT doc, unnest(regexp_extract_all(lower(replace(text, chr(304), 'i ')), '[a-z]+')) AS word FROM passages), totals AS (SELECT word, CAST(count(*) AS BIGINT) AS occurrences FROM tokens GROUP BY word)
SELECT word, occurrences,
       CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS BIGINT) AS rank
FROM totals
