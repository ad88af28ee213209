-- DuckDB reference: postings whose count changes when the doc_revisions feed
-- is applied to the passages index (0 where a side has no posting).
WITH tokens AS (SELECT doc, unnest(regexp_extract_all(lower(replace(text, chr(304), 'i ')), '[a-z]+')) AS word FROM passages), old AS (SELECT word, doc, count(*) AS cnt FROM tokens GROUP BY word, doc), events AS (SELECT DISTINCT revision_id, doc, revision, action, text FROM doc_revisions), latest AS (SELECT *, row_number() OVER (PARTITION BY doc ORDER BY revision DESC) AS rn FROM events), cur AS (SELECT doc, text FROM latest WHERE rn = 1 AND action = 'upsert'), newtok AS (SELECT doc, unnest(regexp_extract_all(lower(replace(text, chr(304), 'i ')), '[a-z]+')) AS word FROM cur), fresh AS (SELECT word, doc, count(*) AS cnt FROM newtok GROUP BY word, doc), changed AS (SELECT DISTINCT doc FROM doc_revisions), oldc AS (SELECT * FROM old WHERE doc IN (SELECT doc FROM changed))
SELECT coalesce(o.word, n.word) AS word, coalesce(o.doc, n.doc) AS doc, CAST(coalesce(o.cnt, 0) AS BIGINT) AS old_cnt, CAST(coalesce(n.cnt, 0) AS BIGINT) AS new_cnt FROM oldc o FULL OUTER JOIN fresh n ON o.word = n.word AND o.doc = n.doc WHERE coalesce(o.cnt, 0) <> coalesce(n.cnt, 0)
