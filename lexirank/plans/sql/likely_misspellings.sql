-- Every rare word against every word that occurs a hundred times as often.
WITH words AS (
    SELECT unnest(regexp_extract_all(lower(text), '[a-z]+')) AS word FROM passages
),
totals AS (
    SELECT word, count(*) AS cnt FROM words GROUP BY word
),
pairs AS (
    SELECT w.word, w.cnt, o.word AS suggestion, levenshtein(w.word, o.word)::INTEGER AS distance, o.cnt AS suggestion_cnt
    FROM totals w JOIN totals o ON o.cnt >= 100 * w.cnt
    WHERE abs(length(w.word) - length(o.word)) <= 2
)
SELECT word, cnt, suggestion, distance, suggestion_cnt
FROM pairs
WHERE distance <= least(2, length(word) // 3)
QUALIFY row_number() OVER (PARTITION BY word ORDER BY distance, suggestion_cnt DESC, suggestion) = 1
