-- DuckDB reference: the passages index after applying the doc_revisions feed.
-- Documents with any event take the counts of their current text (none if
-- deleted); the others keep their passage counts.  Words as in ranked_index.sql.
WITH tokens AS (SELECT doc, unnest(regexp_extract_all(lower(replace(text, chr(304), 'i ')), '[a-z]+')) AS word FROM passages), old AS (SELECT word, doc, count(*) AS cnt FROM tokens GROUP BY word, doc), events AS (SELECT DISTINCT revision_id, doc, revision, action, text FROM doc_revisions), latest AS (SELECT *, row_number() OVER (PARTITION BY doc ORDER BY revision DESC) AS rn FROM events), cur AS (SELECT doc, text FROM latest WHERE rn = 1 AND action = 'upsert'), newtok AS (SELECT doc, unnest(regexp_extract_all(lower(replace(text, chr(304), 'i ')), '[a-z]+')) AS word FROM cur), fresh AS (SELECT word, doc, count(*) AS cnt FROM newtok GROUP BY word, doc), changed AS (SELECT DISTINCT doc FROM doc_revisions), counts AS (SELECT word, doc, cnt FROM old WHERE doc NOT IN (SELECT doc FROM changed) UNION ALL SELECT word, doc, cnt FROM fresh)
SELECT word, doc, CAST(cnt AS BIGINT) AS cnt, CAST(row_number() OVER (PARTITION BY word ORDER BY cnt DESC, doc) AS BIGINT) AS pos FROM counts
