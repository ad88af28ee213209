-- DuckDB reference: every batch_counts row adds its count to its (word, doc).
SELECT word, doc, CAST(sum(cnt) AS BIGINT) AS cnt FROM batch_counts GROUP BY word, doc
