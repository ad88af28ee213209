-- DuckDB reference over batch_counts: each (word, doc)'s running total after
-- every batch that touches it, batches in ascending batch_id.
WITH per_batch AS (SELECT batch_id, word, doc, sum(cnt) AS cnt FROM batch_counts GROUP BY batch_id, word, doc)
SELECT batch_id, word, doc, CAST(sum(cnt) OVER (PARTITION BY word, doc ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total FROM per_batch
