-- DuckDB reference: document versions that hold every word of a standing query.
WITH q AS (SELECT query, regexp_extract_all(lower(replace(query, chr(304), 'i ')), '[a-z]+') AS asked FROM (VALUES ('Kie''s'), ('daff & ZOUR'), ('korra'), ('mérlin'), ('42 !!')) AS t(query))
SELECT DISTINCT query, revision_id, doc, revision, event_time FROM doc_revisions, q
WHERE action = 'upsert' AND len(asked) > 0 AND list_has_all(regexp_extract_all(lower(replace(text, chr(304), 'i ')), '[a-z]+'), asked)
