-- Ranked postings of words under each query prefix; see query_postings.sql for the word rule.
WITH tokens AS (SELECT doc, unnest(regexp_extract_all(lower(replace(text, chr(304), 'i ')), '[a-z]+')) AS word FROM passages), counts AS (SELECT word, doc, CAST(count(*) AS BIGINT) AS cnt FROM tokens GROUP BY word, doc), ranked AS (SELECT word, doc, cnt, CAST(row_number() OVER (PARTITION BY word ORDER BY cnt DESC, doc) AS BIGINT) AS pos FROM counts),
p AS (SELECT * FROM (VALUES ('Br'), ('KO'), ('kie'), ('mac'), ('mé'), ('zzq')) AS t(prefix))
SELECT p.prefix, r.word, r.doc, r.cnt, r.pos FROM p JOIN ranked r ON starts_with(r.word, lower(p.prefix))
