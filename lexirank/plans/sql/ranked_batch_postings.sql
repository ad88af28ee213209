-- DuckDB reference: batch_counts rows ranked as postings, nothing summed.
SELECT word, doc, cnt,
       CAST(row_number() OVER (PARTITION BY word ORDER BY cnt DESC, doc) AS BIGINT) AS pos
FROM batch_counts
