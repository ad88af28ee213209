-- DuckDB reference over the passages table.  Words: maximal a-z runs of the
-- lower-cased text.  DuckDB lower-cases U+0130 to a bare 'i' where Spark keeps a
-- combining dot (a separator), so that letter is rewritten as 'i ' first.
SELECT passage_id, doc, regexp_replace(lower(replace(text, chr(304), 'i ')), '[^a-z]', ' ', 'g') AS text
FROM passages
