-- DuckDB reference: the ranked index of every document's current version in
-- the doc_revisions feed (highest revision; absent if that is a delete).
WITH events AS (SELECT DISTINCT revision_id, doc, revision, action, text FROM doc_revisions), latest AS (SELECT *, row_number() OVER (PARTITION BY doc ORDER BY revision DESC) AS rn FROM events), cur AS (SELECT doc, text FROM latest WHERE rn = 1 AND action = 'upsert'), tokens AS (SELECT doc, unnest(regexp_extract_all(lower(replace(text, chr(304), 'i ')), '[a-z]+')) AS word FROM cur), counts AS (SELECT word, doc, count(*) AS cnt FROM tokens GROUP BY word, doc)
SELECT word, doc, CAST(cnt AS BIGINT) AS cnt, CAST(row_number() OVER (PARTITION BY word ORDER BY cnt DESC, doc) AS BIGINT) AS pos FROM counts
