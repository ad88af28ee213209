-- DuckDB reference: per UTC day of event_time and word, the occurrences in the
-- day's distinct upsert events of doc_revisions and how many of them hold it.
WITH events AS (SELECT DISTINCT revision_id, action, event_time, text FROM doc_revisions), tokens AS (SELECT revision_id, CAST(timezone('UTC', event_time) AS DATE) AS day, unnest(regexp_extract_all(lower(replace(text, chr(304), 'i ')), '[a-z]+')) AS word FROM events WHERE action = 'upsert')
SELECT day, word, CAST(count(*) AS BIGINT) AS cnt, CAST(count(DISTINCT revision_id) AS BIGINT) AS events FROM tokens GROUP BY day, word
