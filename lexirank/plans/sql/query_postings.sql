-- DuckDB reference over the passages table.  Words: maximal a-z runs of the
-- lower-cased text.  DuckDB lower-cases U+0130 to a bare 'i' where Spark keeps a
-- combining dot (a separator), so that letter is rewritten as 'i ' first.
WITH tokens AS (SELECT doc, unnest(regexp_extract_all(lower(replace(text, chr(304), 'i ')), '[a-z]+')) AS word FROM passages), counts AS (SELECT word, doc, CAST(count(*) AS BIGINT) AS cnt FROM tokens GROUP BY word, doc), ranked AS (SELECT word, doc, cnt, CAST(row_number() OVER (PARTITION BY word ORDER BY cnt DESC, doc) AS BIGINT) AS pos FROM counts),
q AS (SELECT * FROM (VALUES ('Vel''t'), ('BRASK-holm'), ('mérlin'), ('İlvar'), ('Korra'), ('42 !!')) AS t(query)),
qw AS (SELECT DISTINCT query, unnest(regexp_extract_all(lower(replace(query, chr(304), 'i ')), '[a-z]+')) AS word FROM q)
SELECT qw.query, r.word, r.doc, r.cnt, r.pos FROM qw JOIN ranked r ON r.word = qw.word
