-- DuckDB reference over the doc_revisions feed: one row per event with its
-- copies, arrival lag in whole seconds (rounded down), lateness (lag above one
-- day) and whether a higher revision of the same document arrived earlier.
WITH events AS (SELECT revision_id, min(doc) AS doc, min(revision) AS revision, min(action) AS action, min(event_time) AS event_time, min(arrived_at) AS arrived_at, count(*) AS copies FROM doc_revisions GROUP BY revision_id), lagged AS (SELECT *, CAST(floor((epoch_us(arrived_at) - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS lag_seconds FROM events)
SELECT e.revision_id, e.doc, e.revision, e.action, CAST(e.copies AS BIGINT) AS copies, e.lag_seconds, e.lag_seconds > 86400 AS late, EXISTS (SELECT 1 FROM events f WHERE f.doc = e.doc AND f.revision > e.revision AND f.arrived_at < e.arrived_at) AS out_of_order FROM lagged e
