-- DuckDB reference: spans of time in which a word's count in a document stayed
-- the same.  At each moment of a change, the highest revision made so far stands.
WITH events AS (SELECT DISTINCT revision_id, doc, revision, action, event_time, text FROM doc_revisions),
moments AS (SELECT DISTINCT doc, event_time AS t FROM events),
standing AS (SELECT m.doc, m.t, e.revision_id FROM moments m JOIN events e ON e.doc = m.doc AND e.event_time <= m.t
    QUALIFY row_number() OVER (PARTITION BY m.doc, m.t ORDER BY e.revision DESC, e.revision_id DESC) = 1),
spans AS (SELECT doc, revision_id, t AS a, lead(t) OVER (PARTITION BY doc ORDER BY t) AS b FROM standing),
tokens AS (SELECT s.doc, a, b, unnest(regexp_extract_all(lower(replace(text, chr(304), 'i ')), '[a-z]+')) AS word FROM spans s JOIN events USING (revision_id) WHERE action = 'upsert'),
counts AS (SELECT word, doc, a, b, count(*) AS cnt FROM tokens GROUP BY ALL),
marked AS (SELECT *, CASE WHEN lag(b) OVER w = a AND lag(cnt) OVER w = cnt THEN 0 ELSE 1 END AS starts FROM counts WINDOW w AS (PARTITION BY word, doc ORDER BY a)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY word, doc ORDER BY a) AS span FROM marked)
SELECT word, doc, CAST(cnt AS BIGINT) AS cnt, min(a) AS valid_from, CASE WHEN count(b) = count(*) THEN max(b) END AS valid_to
FROM numbered GROUP BY word, doc, span, cnt
