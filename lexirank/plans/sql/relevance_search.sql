-- DuckDB reference: BM25 (k1 = 1.2, b = 0.75) over the passages, for each query.
WITH tokens AS (SELECT doc, unnest(regexp_extract_all(lower(replace(text, chr(304), 'i ')), '[a-z]+')) AS word FROM passages),
counts AS (SELECT word, doc, count(*) AS f FROM tokens GROUP BY word, doc),
docs AS (SELECT doc, sum(f) AS len FROM counts GROUP BY doc),
corpus AS (SELECT count(*) AS n, avg(len) AS mean FROM docs),
holding AS (SELECT word, count(*) AS df FROM counts GROUP BY word),
q AS (SELECT * FROM (VALUES ('Kie''s'), ('korra, DAFF'), ('brask-holm'), ('mérlin'), ('42 !!')) AS t(query)),
asked AS (SELECT DISTINCT query, unnest(regexp_extract_all(lower(replace(query, chr(304), 'i ')), '[a-z]+')) AS word FROM q),
found AS (SELECT query, doc, count(*) AS matched, sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len / mean)) AS score
    FROM asked JOIN counts USING (word) JOIN docs USING (doc) JOIN holding USING (word), corpus GROUP BY query, doc)
SELECT query, doc, matched, score, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, doc) AS BIGINT) AS pos FROM found
