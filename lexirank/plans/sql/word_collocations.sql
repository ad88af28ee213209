-- Neighbouring words whose log-likelihood ratio is at least 10.83; see query_postings.sql for the word rule.
WITH texts AS (SELECT regexp_extract_all(lower(replace(text, chr(304), 'i ')), '[a-z]+') AS w FROM passages),
places AS (SELECT w, unnest(range(1, len(w))) AS i FROM texts WHERE len(w) > 1),
pairs AS (SELECT w[i] AS first, w[i + 1] AS second, count(*) AS cnt FROM places GROUP BY ALL),
cells AS (SELECT *, sum(cnt) OVER (PARTITION BY first) AS r, sum(cnt) OVER (PARTITION BY second) AS k, sum(cnt) OVER () AS n FROM pairs),
observed AS (SELECT *, [cnt, r - cnt, k - cnt, n - r - k + cnt]::DOUBLE[] AS o, [r * k / n::DOUBLE, r * (n - k) / n::DOUBLE, (n - r) * k / n::DOUBLE, (n - r) * (n - k) / n::DOUBLE] AS e FROM cells),
scored AS (SELECT first, second, cnt, e[1] AS expected, 2 * list_sum([CASE WHEN o[j] > 0 THEN o[j] * ln(o[j] / e[j]) ELSE 0 END FOR j IN [1, 2, 3, 4]]) AS strength FROM observed)
SELECT first, second, cnt, expected, strength FROM scored WHERE strength >= 10.83 AND cnt > expected
