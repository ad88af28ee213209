"""Sketch-based queries against exact answers computed by DuckDB."""

from __future__ import annotations

import os

import duckdb

from lexirank.plans import tables
from tests.helpers import data_dir

TOKENS = (
    "SELECT doc, unnest(regexp_extract_all(lower(replace(text, chr(304), 'i ')), '[a-z]+')) AS word "
    "FROM read_parquet('{path}')"
)


def _exact(sql):
    folder = data_dir("sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW tokens AS {TOKENS.format(path=os.path.join(folder, 'passages.parquet'))}")
    return con.execute(sql).fetchall()


def test_vocabulary_size_within_five_percent(spark):
    (row,) = tables.approx_vocabulary_size(spark, data_dir("sf0.01")).collect()
    ((distinct, tokens),) = _exact("SELECT count(DISTINCT word), count(*) FROM tokens")
    assert row.tokens == tokens
    assert abs(row.distinct_words - distinct) <= 0.05 * distinct


def test_document_frequency_within_five_percent_for_every_word(spark):
    got = {r.word: r.docs for r in tables.approx_document_frequency(spark, data_dir("sf0.01")).collect()}
    exact = dict(_exact("SELECT word, count(DISTINCT doc) FROM tokens GROUP BY word"))
    assert set(got) == set(exact)
    assert all(abs(got[w] - exact[w]) <= 0.05 * exact[w] for w in exact)


def test_heavy_hitters(spark, share=0.001):
    got = {r.word: r.occurrences for r in tables.heavy_hitter_words(spark, data_dir("sf0.01"), share).collect()}
    exact = dict(_exact("SELECT word, count(*) FROM tokens GROUP BY word"))
    total = sum(exact.values())
    assert {w for w, c in exact.items() if c >= share * total} <= set(got)
    assert all(exact[w] >= 0.9 * share * total for w in got)
    assert all(abs(got[w] - exact[w]) <= 0.02 * exact[w] for w in got)


def test_posting_length_quantiles(spark):
    (row,) = tables.posting_length_quantiles(spark, data_dir("sf0.01")).collect()
    dfs = sorted(c for _, c in _exact("SELECT word, count(DISTINCT doc) FROM tokens GROUP BY word"))
    w = len(dfs)
    assert row.words == w and row.max_docs == dfs[-1]
    for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        lo = sum(1 for d in dfs if d < value)
        hi = sum(1 for d in dfs if d <= value)
        target = q * w
        assert lo - 0.01 * w <= target <= hi + 0.01 * w
