-- DuckDB reference: batch_counts rows grouped into one ordered list per word.
SELECT word, list({'doc': doc, 'cnt': cnt} ORDER BY cnt DESC, doc) AS postings
FROM batch_counts GROUP BY word
