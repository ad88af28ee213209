-- DuckDB reference over the doc_revisions feed.  Rows with one revision_id are
-- one event; a document's current version is its highest revision, absent if
-- that event is a delete.
WITH events AS (SELECT DISTINCT revision_id, doc, revision, action, event_time, text FROM doc_revisions), latest AS (SELECT *, row_number() OVER (PARTITION BY doc ORDER BY revision DESC) AS rn FROM events)
SELECT doc, revision, event_time, text FROM latest WHERE rn = 1 AND action = 'upsert'
